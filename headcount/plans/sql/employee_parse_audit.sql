-- employee_parse_audit
SELECT 'birth_date' AS column_name, count(birth_date) AS present,
  count(*) FILTER (WHERE birth_date IS NOT NULL AND (CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(birth_date, '/0000') THEN CAST(try_strptime(birth_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparsed
FROM employees
UNION ALL
SELECT 'hire_date' AS column_name, count(hire_date) AS present,
  count(*) FILTER (WHERE hire_date IS NOT NULL AND (CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(hire_date, '/0000') THEN CAST(try_strptime(hire_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparsed
FROM employees
UNION ALL
SELECT 'termination_date' AS column_name, count(termination_date) AS present,
  count(*) FILTER (WHERE termination_date IS NOT NULL AND (CASE WHEN regexp_full_match(termination_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(termination_date, '/0000') THEN CAST(try_strptime(termination_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparsed
FROM employees
UNION ALL
SELECT 'zip' AS column_name, count(zip) AS present,
  count(*) FILTER (WHERE zip IS NOT NULL AND (CASE WHEN regexp_full_match(zip, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(zip) AS INTEGER) END) IS NULL) AS unparsed
FROM employees
UNION ALL
SELECT 'age' AS column_name, count(age) AS present,
  count(*) FILTER (WHERE age IS NOT NULL AND (CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(age) AS INTEGER) END) IS NULL) AS unparsed
FROM employees
UNION ALL
SELECT 'pay_rate' AS column_name, count(pay_rate) AS present,
  count(*) FILTER (WHERE pay_rate IS NOT NULL AND (CASE WHEN regexp_full_match(pay_rate, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(trim(pay_rate) AS DOUBLE) END) IS NULL) AS unparsed
FROM employees

-- quarantine_bad_employee_rows
SELECT * FROM (
  SELECT *, list_filter([CASE WHEN birth_date IS NOT NULL AND (CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(birth_date, '/0000') THEN CAST(try_strptime(birth_date, '%m/%d/%Y') AS DATE) END) IS NULL THEN 'birth_date' END, CASE WHEN hire_date IS NOT NULL AND (CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(hire_date, '/0000') THEN CAST(try_strptime(hire_date, '%m/%d/%Y') AS DATE) END) IS NULL THEN 'hire_date' END, CASE WHEN termination_date IS NOT NULL AND (CASE WHEN regexp_full_match(termination_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(termination_date, '/0000') THEN CAST(try_strptime(termination_date, '%m/%d/%Y') AS DATE) END) IS NULL THEN 'termination_date' END, CASE WHEN pay_rate IS NOT NULL AND (CASE WHEN regexp_full_match(pay_rate, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(trim(pay_rate) AS DOUBLE) END) IS NULL THEN 'pay_rate' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM employees
) WHERE len(bad_columns) > 0

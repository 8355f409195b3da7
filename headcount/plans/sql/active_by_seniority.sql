-- active_by_seniority
WITH typed AS (
  SELECT
    employee_number,
    employee_name,
    state,
    CASE WHEN regexp_full_match(zip, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(zip) AS INTEGER) END AS zip,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(birth_date, '/0000') THEN CAST(try_strptime(birth_date, '%m/%d/%Y') AS DATE) END AS birth_date,
    CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
    sex,
    marital_status,
    citizenship,
    hispanic_latino,
    race,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(hire_date, '/0000') THEN CAST(try_strptime(hire_date, '%m/%d/%Y') AS DATE) END AS hire_date,
    CASE WHEN regexp_full_match(termination_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(termination_date, '/0000') THEN CAST(try_strptime(termination_date, '%m/%d/%Y') AS DATE) END AS termination_date,
    exit_reason,
    status,
    department,
    position,
    CASE WHEN regexp_full_match(pay_rate, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(trim(pay_rate) AS DOUBLE) END AS pay_rate,
    manager_name,
    source,
    performance,
    exported_at
  FROM employees
)
SELECT employee_name, hire_date AS employed_since
FROM typed WHERE status = 'Active'
ORDER BY employed_since ASC NULLS FIRST

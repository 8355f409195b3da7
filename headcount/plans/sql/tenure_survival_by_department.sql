-- tenure_survival_by_department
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
  FROM (SELECT * FROM employees QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1)
),
latest AS (SELECT CAST(max(exported_at) AS DATE) AS day FROM employees),
people AS (
  SELECT department, coalesce(termination_date <= day, false) AS gone,
    date_diff('day', hire_date, CASE WHEN termination_date <= day THEN termination_date ELSE day END) AS tenure
  FROM typed, latest
  WHERE hire_date <= day AND (termination_date IS NULL OR termination_date >= hire_date)
),
steps AS (
  SELECT department, tenure, count(*) FILTER (WHERE gone) AS leavers,
    sum(count(*)) OVER (PARTITION BY department ORDER BY tenure DESC) AS at_risk
  FROM people GROUP BY department, tenure
)
SELECT department, CAST(tenure AS INTEGER) AS tenure_days, leavers, CAST(at_risk AS BIGINT) AS at_risk,
  product(1 - leavers / at_risk) OVER (PARTITION BY department ORDER BY tenure) AS survival
FROM steps WHERE leavers > 0

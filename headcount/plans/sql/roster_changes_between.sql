-- roster_changes_between
WITH a AS (
  SELECT * FROM employees WHERE exported_at <= TIMESTAMP '2026-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1
), b AS (
  SELECT * FROM employees WHERE exported_at <= TIMESTAMP '2026-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1
)
SELECT CASE WHEN a.employee_number IS NULL THEN 'new' ELSE 'changed' END AS change, b.*
FROM b LEFT JOIN a ON a.employee_number = b.employee_number
WHERE a.employee_number IS NULL OR row(a.employee_name, a.state, a.zip, a.birth_date, a.age, a.sex, a.marital_status, a.citizenship, a.hispanic_latino, a.race, a.hire_date, a.termination_date, a.exit_reason, a.status, a.department, a.position, a.pay_rate, a.manager_name, a.source, a.performance) IS DISTINCT FROM row(b.employee_name, b.state, b.zip, b.birth_date, b.age, b.sex, b.marital_status, b.citizenship, b.hispanic_latino, b.race, b.hire_date, b.termination_date, b.exit_reason, b.status, b.department, b.position, b.pay_rate, b.manager_name, b.source, b.performance)

-- roster_history
WITH d AS (SELECT DISTINCT * FROM employees),
s AS (
  SELECT *, row(employee_name, state, zip, birth_date, age, sex, marital_status, citizenship, hispanic_latino, race, hire_date, termination_date, exit_reason, status, department, position, pay_rate, manager_name, source, performance) IS DISTINCT FROM lag(row(employee_name, state, zip, birth_date, age, sex, marital_status, citizenship, hispanic_latino, race, hire_date, termination_date, exit_reason, status, department, position, pay_rate, manager_name, source, performance)) OVER (PARTITION BY employee_number ORDER BY exported_at) AS starts
  FROM d
)
SELECT employee_number, employee_name, state, zip, birth_date, age, sex, marital_status, citizenship, hispanic_latino, race, hire_date, termination_date, exit_reason, status, department, position, pay_rate, manager_name, source, performance, exported_at AS valid_from,
  lead(exported_at) OVER (PARTITION BY employee_number ORDER BY exported_at) AS valid_to
FROM s WHERE starts

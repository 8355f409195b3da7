-- active_headcount_by_department
SELECT department, count(*) AS active_employees
FROM (SELECT * FROM employees
QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1)
WHERE status = 'Active' GROUP BY department

-- conflicting_employee_records
SELECT employee_number, count(*) AS versions, min(exported_at) AS first_export, max(exported_at) AS last_export
FROM (SELECT DISTINCT * FROM employees) GROUP BY employee_number HAVING count(*) > 1

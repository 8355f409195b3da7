-- span_of_control
SELECT manager_name, count(*) AS direct_reports, count(DISTINCT department) AS departments
FROM (SELECT * FROM employees
QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1)
WHERE status = 'Active' AND manager_name IS NOT NULL
GROUP BY manager_name

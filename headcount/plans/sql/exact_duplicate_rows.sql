-- exact_duplicate_rows
SELECT employee_number, exported_at, count(*) AS copies
FROM employees GROUP BY employee_number, exported_at HAVING count(*) > 1

-- current_roster
SELECT * FROM employees
QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1

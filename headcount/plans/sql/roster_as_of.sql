-- roster_as_of
SELECT * FROM employees WHERE exported_at <= TIMESTAMP '2026-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1

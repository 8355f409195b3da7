-- An employee is missing if the next export of them comes over 180 days later, or none does although
-- exports go on for 180 days, and 30 more for late ones.
WITH stamps AS (
  SELECT employee_number, exported_at, max(status) AS status,
    lead(exported_at) OVER (PARTITION BY employee_number ORDER BY exported_at) AS next_export
  FROM employees GROUP BY employee_number, exported_at
)
SELECT employee_number, exported_at AS last_exported, exported_at + INTERVAL 180 DAY AS missing_since
FROM stamps
WHERE status = 'Active'
  AND (next_export IS NULL OR next_export > exported_at + INTERVAL 180 DAY)
  AND exported_at + INTERVAL 180 DAY <= (SELECT max(exported_at) FROM employees) - INTERVAL 30 DAY

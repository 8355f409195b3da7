-- Dates are month/day/four-digit year; the last export of a name by the end of the hire day counts.
WITH roster AS (
  SELECT *, row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) AS place
  FROM employees
),
hires AS (
  SELECT employee_number, manager_name,
    CASE WHEN regexp_full_match(hire_date, '\d{1,2}/\d{1,2}/\d{4}')
      THEN CAST(try_strptime(hire_date, '%m/%d/%Y') AS DATE) END AS hire_date
  FROM roster WHERE place = 1
),
found AS (
  SELECT h.*, m.employee_number AS manager_number, m.position, m.department, m.status, m.exported_at,
    row_number() OVER (
      PARTITION BY h.employee_number ORDER BY m.exported_at DESC NULLS LAST, m.employee_number DESC
    ) AS place
  FROM hires h LEFT JOIN employees m
    ON m.employee_name = h.manager_name AND m.exported_at < h.hire_date + INTERVAL 1 DAY
  WHERE h.hire_date IS NOT NULL AND h.manager_name IS NOT NULL
)
SELECT employee_number, hire_date, manager_name, manager_number, position AS manager_position,
  department AS manager_department, status AS manager_status, exported_at AS recorded_at
FROM found WHERE place = 1

-- headcount_at_month_end
WITH b AS (
  SELECT date_trunc('month', min(exported_at)) AS lo, date_trunc('month', max(exported_at)) AS hi
  FROM employees
),
m AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
r AS (
  SELECT m.month, e.department, e.status,
    row_number() OVER (PARTITION BY m.month, e.employee_number ORDER BY e.exported_at DESC) AS rn
  FROM m JOIN employees e ON e.exported_at < m.month + INTERVAL 1 MONTH
)
SELECT month, department, count(*) AS active_employees
FROM r WHERE rn = 1 AND status = 'Active'
GROUP BY month, department

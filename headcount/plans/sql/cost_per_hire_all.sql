-- cost_per_hire_all
SELECT c.source, c.total_cost, h.hires, c.total_cost / h.hires AS cost_per_hire
FROM recruiting_costs c
JOIN (SELECT source, count(*) AS hires FROM employees WHERE source IS NOT NULL AND source <> 'Employee Referral' GROUP BY source) h
  ON c.source = h.source

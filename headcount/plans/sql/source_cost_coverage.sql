-- source_cost_coverage
SELECT coalesce(h.source, c.source) AS source, coalesce(h.hires, 0) AS hires,
  coalesce(c.cost_rows, 0) AS cost_rows, c.total_cost
FROM (SELECT source, count(*) AS hires FROM employees WHERE source IS NOT NULL GROUP BY source) h
FULL OUTER JOIN (SELECT source, count(*) AS cost_rows, CAST(sum(total_cost) AS BIGINT) AS total_cost FROM recruiting_costs GROUP BY source) c
  ON h.source = c.source

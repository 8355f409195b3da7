-- Follows manager names upwards from every name that is reported to. No shortest way has more steps
-- than there are links, so that bounds the search in loops.
WITH RECURSIVE active AS (
  SELECT employee_name, manager_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) AS place
    FROM employees
  )
  WHERE place = 1 AND status = 'Active' AND manager_name IS NOT NULL
),
direct AS (SELECT manager_name AS node, count(*) AS reports FROM active GROUP BY manager_name),
links AS (
  SELECT DISTINCT employee_name AS node, manager_name AS above
  FROM active WHERE employee_name IN (SELECT node FROM direct)
),
up(node, above, steps) AS (
  SELECT node, node, 1 FROM direct
  UNION
  SELECT up.node, links.above, up.steps + 1
  FROM up JOIN links ON links.node = up.above
  WHERE up.steps <= (SELECT count(*) FROM links)
),
shortest AS (SELECT node, above, min(steps) AS steps FROM up GROUP BY node, above)
SELECT above AS manager_name, CAST(sum(reports) AS BIGINT) AS all_reports, CAST(max(steps) AS INTEGER) AS levels
FROM shortest JOIN direct USING (node)
GROUP BY above

-- exit_reason_share_folded
SELECT exit_reason, exits, CAST(CASE WHEN (CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100) - floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) = 0.5 THEN floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) + abs(floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) % 2) ELSE round((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) END AS DOUBLE) / 100 AS pct,
  CAST(CAST(CASE WHEN (CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100) - floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) = 0.5 THEN floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) + abs(floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) % 2) ELSE round((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) END AS DOUBLE) / 100 AS VARCHAR) || '%' AS pct_label
FROM (SELECT lower(trim(exit_reason)) AS exit_reason, count(*) AS exits FROM employees WHERE exit_reason IS NOT NULL AND exit_reason NOT IN ('N/A - still employed', 'N/A - Has not started yet') GROUP BY lower(trim(exit_reason)))

-- exit_reason_pct_text
SELECT exit_reason, exits, CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) || ' Pct' AS pct_text
FROM (SELECT exit_reason, count(*) AS exits FROM employees WHERE exit_reason IS NOT NULL AND exit_reason NOT IN ('N/A - still employed', 'N/A - Has not started yet') GROUP BY exit_reason)

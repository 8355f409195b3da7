-- top_hiring_sources
SELECT source, count(*) AS hires FROM employees
WHERE source IS NOT NULL AND source <> 'Employee Referral'
GROUP BY source ORDER BY hires DESC, source ASC LIMIT 3

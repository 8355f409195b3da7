-- hire_retention_by_source
WITH r AS (
  SELECT source,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(hire_date, '/0000') THEN CAST(try_strptime(hire_date, '%m/%d/%Y') AS DATE) END AS hired,
    CASE WHEN regexp_full_match(termination_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(termination_date, '/0000') THEN CAST(try_strptime(termination_date, '%m/%d/%Y') AS DATE) END AS gone,
    (SELECT CAST(max(exported_at) AS DATE) FROM employees) AS today
  FROM employees
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1
),
c AS (
  SELECT source, CAST(year(hired) AS INTEGER) AS hire_year, count(*) AS hires,
    count(*) FILTER (today - hired >= 365) AS measured,
    count(*) FILTER (today - hired >= 365 AND (gone IS NULL OR gone - hired >= 365)) AS retained
  FROM r WHERE hired IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN measured > 0 THEN retained / measured END AS retention_rate FROM c

-- report_suite
WITH typed AS (
  SELECT
    employee_number,
    employee_name,
    state,
    CASE WHEN regexp_full_match(zip, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(zip) AS INTEGER) END AS zip,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(birth_date, '/0000') THEN CAST(try_strptime(birth_date, '%m/%d/%Y') AS DATE) END AS birth_date,
    CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
    sex,
    marital_status,
    citizenship,
    hispanic_latino,
    race,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(hire_date, '/0000') THEN CAST(try_strptime(hire_date, '%m/%d/%Y') AS DATE) END AS hire_date,
    CASE WHEN regexp_full_match(termination_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(termination_date, '/0000') THEN CAST(try_strptime(termination_date, '%m/%d/%Y') AS DATE) END AS termination_date,
    exit_reason,
    status,
    department,
    position,
    CASE WHEN regexp_full_match(pay_rate, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(trim(pay_rate) AS DOUBLE) END AS pay_rate,
    manager_name,
    source,
    performance,
    exported_at
  FROM employees
)
SELECT 'pay_by_gender' AS report, (SELECT count(*) FROM (SELECT lower(sex) AS gender, min(pay_rate) AS min_pay, CAST(CASE WHEN (CAST(CAST(avg(pay_rate) AS VARCHAR) AS DECIMAL(34, 20)) * 100) - floor((CAST(CAST(avg(pay_rate) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) = 0.5 THEN floor((CAST(CAST(avg(pay_rate) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) + abs(floor((CAST(CAST(avg(pay_rate) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) % 2) ELSE round((CAST(CAST(avg(pay_rate) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) END AS DOUBLE) / 100 AS avg_pay, max(pay_rate) AS max_pay
FROM typed GROUP BY lower(sex))) AS rows
UNION ALL
SELECT 'tenure_by_department' AS report, (SELECT count(*) FROM (SELECT department, CAST(CASE WHEN (CAST(CAST(avg((termination_date - hire_date) / 365.0) AS VARCHAR) AS DECIMAL(34, 20)) * 100) - floor((CAST(CAST(avg((termination_date - hire_date) / 365.0) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) = 0.5 THEN floor((CAST(CAST(avg((termination_date - hire_date) / 365.0) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) + abs(floor((CAST(CAST(avg((termination_date - hire_date) / 365.0) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) % 2) ELSE round((CAST(CAST(avg((termination_date - hire_date) / 365.0) AS VARCHAR) AS DECIMAL(34, 20)) * 100)) END AS DOUBLE) / 100 AS avg_tenure_years
FROM typed WHERE termination_date IS NOT NULL GROUP BY department
ORDER BY avg((termination_date - hire_date) / 365.0) DESC NULLS LAST)) AS rows
UNION ALL
SELECT 'hires_by_month' AS report, (SELECT count(*) FROM (SELECT CAST(year(hire_date) AS INTEGER) AS hire_year,
  count(*) FILTER (WHERE month(hire_date) = 1) AS january,
  count(*) FILTER (WHERE month(hire_date) = 2) AS february,
  count(*) FILTER (WHERE month(hire_date) = 3) AS march,
  count(*) FILTER (WHERE month(hire_date) = 4) AS april,
  count(*) FILTER (WHERE month(hire_date) = 5) AS may,
  count(*) FILTER (WHERE month(hire_date) = 6) AS june,
  count(*) FILTER (WHERE month(hire_date) = 7) AS july,
  count(*) FILTER (WHERE month(hire_date) = 8) AS august,
  count(*) FILTER (WHERE month(hire_date) = 9) AS september,
  count(*) FILTER (WHERE month(hire_date) = 10) AS october,
  count(*) FILTER (WHERE month(hire_date) = 11) AS november,
  count(*) FILTER (WHERE month(hire_date) = 12) AS december
FROM typed WHERE hire_date IS NOT NULL GROUP BY year(hire_date)
ORDER BY hire_year DESC)) AS rows
UNION ALL
SELECT 'active_by_seniority' AS report, (SELECT count(*) FROM (SELECT employee_name, hire_date AS employed_since
FROM typed WHERE status = 'Active'
ORDER BY employed_since ASC NULLS FIRST)) AS rows
UNION ALL
SELECT 'cost_per_hire' AS report, (SELECT count(*) FROM (SELECT c.source, c.total_cost, h.hires, c.total_cost / h.hires AS cost_per_hire
FROM (SELECT source, total_cost FROM recruiting_costs
      WHERE total_cost IS NOT NULL AND total_cost <> 0
      ORDER BY total_cost DESC, source ASC LIMIT 3) c
JOIN (SELECT source, count(*) AS hires FROM typed
      WHERE source IS NOT NULL AND source <> 'Employee Referral' GROUP BY source) h
  ON c.source = h.source)) AS rows
UNION ALL
SELECT 'contract_days_by_gender' AS report, (SELECT count(*) FROM (SELECT lower(sex) AS gender, avg(termination_date - hire_date) AS avg_contract_days
FROM typed GROUP BY lower(sex))) AS rows
UNION ALL
SELECT 'exit_reason_share' AS report, (SELECT count(*) FROM (SELECT exit_reason, exits, CAST(CASE WHEN (CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100) - floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) = 0.5 THEN floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) + abs(floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) % 2) ELSE round((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) END AS DOUBLE) / 100 AS pct,
  CAST(CAST(CASE WHEN (CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100) - floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) = 0.5 THEN floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) + abs(floor((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) % 2) ELSE round((CAST(CAST(exits / sum(exits) OVER () * 100 AS VARCHAR) AS DECIMAL(34, 20)) * 100)) END AS DOUBLE) / 100 AS VARCHAR) || '%' AS pct_label
FROM (SELECT exit_reason, count(*) AS exits FROM typed WHERE exit_reason IS NOT NULL AND exit_reason NOT IN ('N/A - still employed', 'N/A - Has not started yet') GROUP BY exit_reason))) AS rows
UNION ALL
SELECT 'performance_by_department' AS report, (SELECT count(*) FROM (SELECT department, avg(CASE performance WHEN 'Exceptional' THEN 6 WHEN 'Exceeds' THEN 5 WHEN 'Fully Meets' THEN 4 WHEN '90-day meets' THEN 3 WHEN 'Needs Improvement' THEN 2 WHEN 'N/A- too early to review' THEN 1 WHEN 'PIP' THEN 0 END) AS avg_score
FROM typed GROUP BY department
ORDER BY avg_score DESC NULLS LAST)) AS rows
UNION ALL
SELECT 'quarterly_costs' AS report, (SELECT count(*) FROM (SELECT source,
  CAST(january AS BIGINT) + february + march AS q1,
  CAST(april AS BIGINT) + may + june AS q2,
  CAST(july AS BIGINT) + august + september AS q3,
  CAST(october AS BIGINT) + november + december AS q4
FROM recruiting_costs)) AS rows
UNION ALL
SELECT 'pay_vs_salary_grid' AS report, (SELECT count(*) FROM (SELECT p.position, p.min_pay, p.avg_pay, p.max_pay, g.annual_min, g.annual_mid, g.annual_max
FROM (SELECT position, min(pay_rate) AS min_pay, avg(pay_rate) AS avg_pay, max(pay_rate) AS max_pay
      FROM typed GROUP BY position) p
JOIN salary_grid g ON p.position = g.position)) AS rows
UNION ALL
SELECT 'positions_off_grid' AS report, (SELECT count(*) FROM (SELECT position, min(pay_rate) AS min_pay, avg(pay_rate) AS avg_pay, max(pay_rate) AS max_pay,
  count(pay_rate) AS paid_employees
FROM typed e
WHERE NOT EXISTS (SELECT 1 FROM salary_grid g WHERE g.position = e.position)
GROUP BY position)) AS rows

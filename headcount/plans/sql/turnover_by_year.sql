-- turnover_by_year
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
  FROM (SELECT * FROM employees QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY exported_at DESC) = 1)
),
d AS (SELECT department, hire_date, termination_date FROM typed WHERE hire_date IS NOT NULL),
le AS (SELECT max(year(exported_at)) AS y FROM employees),
ly AS (SELECT greatest(max(year(hire_date)), max(year(termination_date)), (SELECT y FROM le)) AS y FROM d),
s AS (
  SELECT department, hire_date, termination_date,
    unnest(range(year(hire_date), greatest(year(hire_date), coalesce(year(termination_date), (SELECT y FROM ly))) + 1)) AS year
  FROM d
),
c AS (
  SELECT department, year,
    count(*) FILTER (WHERE hire_date < make_date(year, 1, 1) AND (termination_date IS NULL OR termination_date >= make_date(year, 1, 1))) AS headcount_start,
    count(*) FILTER (WHERE hire_date <= make_date(year, 12, 31) AND (termination_date IS NULL OR termination_date > make_date(year, 12, 31))) AS headcount_end,
    count(*) FILTER (WHERE year(termination_date) = year) AS leavers
  FROM s
  WHERE year <= (SELECT y FROM le) OR year IN (SELECT year(hire_date) FROM d UNION SELECT year(termination_date) FROM d WHERE year(termination_date) >= year(hire_date))
  GROUP BY department, year
)
SELECT department, CAST(year AS INTEGER) AS calendar_year, headcount_start, headcount_end, leavers,
  CASE WHEN (headcount_start + headcount_end) / 2.0 > 0 THEN leavers / ((headcount_start + headcount_end) / 2.0) END AS turnover
FROM c

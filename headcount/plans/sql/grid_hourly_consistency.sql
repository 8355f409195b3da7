-- grid_hourly_consistency
SELECT * FROM salary_grid
WHERE hourly_min IS NULL OR abs(hourly_min - annual_min / 2080.0) >= 0.006
   OR hourly_mid IS NULL OR abs(hourly_mid - annual_mid / 2080.0) >= 0.006
   OR hourly_max IS NULL OR abs(hourly_max - annual_max / 2080.0) >= 0.006

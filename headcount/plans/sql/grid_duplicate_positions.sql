-- grid_duplicate_positions
SELECT g.position, g.band_rows, d.distinct_bands
FROM (SELECT position, count(*) AS band_rows FROM salary_grid GROUP BY position HAVING count(*) > 1) g
JOIN (SELECT position, count(*) AS distinct_bands FROM (SELECT DISTINCT position, annual_min, annual_mid, annual_max FROM salary_grid) GROUP BY position) d
  ON g.position = d.position

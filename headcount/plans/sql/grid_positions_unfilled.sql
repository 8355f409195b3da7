-- grid_positions_unfilled
SELECT * FROM salary_grid g
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.position = g.position)

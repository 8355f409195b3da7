-- load_salary_grid
SELECT * FROM salary_grid

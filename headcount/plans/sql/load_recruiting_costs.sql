-- load_recruiting_costs
SELECT * FROM recruiting_costs

-- cost_total_mismatch
SELECT source, total_cost, month_sum, total_cost - month_sum AS difference
FROM (SELECT source, total_cost, CAST(january AS BIGINT) + CAST(february AS BIGINT) + CAST(march AS BIGINT) + CAST(april AS BIGINT) + CAST(may AS BIGINT) + CAST(june AS BIGINT) + CAST(july AS BIGINT) + CAST(august AS BIGINT) + CAST(september AS BIGINT) + CAST(october AS BIGINT) + CAST(november AS BIGINT) + CAST(december AS BIGINT) AS month_sum FROM recruiting_costs)
WHERE month_sum IS NULL OR total_cost IS NULL OR total_cost <> month_sum

-- quarterly_costs
SELECT source,
  CAST(january AS BIGINT) + february + march AS q1,
  CAST(april AS BIGINT) + may + june AS q2,
  CAST(july AS BIGINT) + august + september AS q3,
  CAST(october AS BIGINT) + november + december AS q4
FROM recruiting_costs

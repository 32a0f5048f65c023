SELECT subaccountid, region, cost_day + 1 AS gap_start,
       lead(cost_day) OVER (PARTITION BY subaccountid, region ORDER BY cost_day) - 1 AS gap_end,
       (gap_end - cost_day)::INT AS missing_days
FROM charges
WHERE cost_day IS NOT NULL
QUALIFY missing_days > 0

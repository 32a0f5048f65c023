SELECT stage, billingcurrency, count(*) AS daily_rows, max(cost_day) AS last_day,
       sum(daily_effectivecost) AS effective_cost
FROM (SELECT *, unnest([1, 2, 3]) AS stage FROM daily)
WHERE stage = 3 OR cost_day < DATE '2025-06-30'
GROUP BY ALL

SELECT *,
       sum(effective_cost) OVER (
           PARTITION BY compartmentid, billingcurrency, last_day(cost_day) ORDER BY cost_day
       ) AS month_to_date,
       sum(effective_cost) OVER (
           PARTITION BY compartmentid, billingcurrency
           ORDER BY cost_day RANGE INTERVAL 6 DAYS PRECEDING
       ) AS trailing_7_days
FROM (
    SELECT compartmentid, billingcurrency, cost_day, sum(cost) AS effective_cost
    FROM charges
    WHERE cost_day IS NOT NULL
    GROUP BY ALL
)

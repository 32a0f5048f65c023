SELECT *, quantile_disc(effective_cost, 0.5) OVER history AS usual_cost,
       (count(*) OVER history)::INT AS history_days
FROM (
    SELECT resourceid, billingcurrency, cost_day, sum(cost) AS effective_cost
    FROM charges
    WHERE chargecategory = 'Usage' AND resourceid IS NOT NULL AND cost_day IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (
    PARTITION BY resourceid, billingcurrency
    ORDER BY cost_day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_days >= 7 AND usual_cost > 0 AND effective_cost > 3 * usual_cost

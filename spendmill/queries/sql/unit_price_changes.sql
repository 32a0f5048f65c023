SELECT skuid, billingcurrency, cost_day AS change_day,
       lag(cost_day) OVER series AS previous_day,
       lag(new_price) OVER series AS old_price, new_price,
       (new_price - old_price)::DOUBLE / nullif(old_price, 0) AS change_ratio
FROM (
    SELECT skuid, billingcurrency, cost_day, max(listunitprice) AS new_price
    FROM charges
    WHERE chargecategory = 'Usage'
      AND skuid IS NOT NULL AND listunitprice IS NOT NULL AND cost_day IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY skuid, billingcurrency ORDER BY cost_day)
QUALIFY old_price <> new_price

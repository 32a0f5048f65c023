SELECT cost_day, billingcurrency, count(*) AS kept_rows, sum(cost) AS effective_cost
FROM (
    SELECT DISTINCT * FROM charges WHERE referencenumber IS NOT NULL
    UNION ALL
    SELECT * FROM charges WHERE referencenumber IS NULL
)
GROUP BY ALL

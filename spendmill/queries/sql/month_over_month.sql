SELECT compartmentid, servicename, billingcurrency, month,
       sum(this_month) AS effective_cost, sum(last_month) AS previous_cost,
       sum(this_month - last_month) AS cost_change,
       sum(this_month - last_month)::DOUBLE / nullif(abs(sum(last_month)), 0) AS change_ratio
FROM (
    SELECT compartmentid, servicename, billingcurrency, month, cost AS this_month, 0 AS last_month
    FROM charges
    UNION ALL
    SELECT compartmentid, servicename, billingcurrency, (month + INTERVAL 1 MONTH)::DATE, 0, cost
    FROM charges
)
WHERE month > (SELECT min(month) FROM charges) AND month <= (SELECT max(month) FROM charges)
GROUP BY ALL

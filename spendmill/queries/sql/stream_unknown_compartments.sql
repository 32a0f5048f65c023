SELECT compartmentid, billingcurrency, max(compartmentname) AS reported_name,
       count(*) AS charge_rows, sum(cost) AS effective_cost,
       min(cost_day) AS first_day, max(cost_day) AS last_day
FROM charges ANTI JOIN compartments ON compartment_id = compartmentid
WHERE compartmentid IS NOT NULL
GROUP BY ALL

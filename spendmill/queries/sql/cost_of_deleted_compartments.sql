SELECT compartment_id, billingcurrency, name, last_refresh_ts::DATE AS deleted_day,
       sum(cost) AS effective_cost, max(cost_day) AS last_cost_day,
       sum(if(cost_day > last_refresh_ts::DATE, cost, 0)) AS cost_after_deletion
FROM charges JOIN compartments ON compartment_id = compartmentid
WHERE lifecycle_state = 'DELETED'
GROUP BY ALL

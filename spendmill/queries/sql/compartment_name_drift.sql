SELECT compartmentid, compartmentname AS reported_name, name AS current_name,
       count(*) AS charge_rows, min(cost_day) AS first_day, max(cost_day) AS last_day
FROM charges JOIN compartments ON compartment_id = compartmentid
WHERE compartment_id <> 'tenancy.main'
  AND compartmentname IS NOT NULL
  AND compartmentname IS DISTINCT FROM name
GROUP BY ALL

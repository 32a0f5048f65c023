SELECT CASE WHEN compartmentid IS NULL THEN 'NO_ID'
            WHEN compartment_id IS NULL THEN 'UNKNOWN_ID'
            WHEN path IS NULL THEN 'UNREACHABLE'
            ELSE 'OK' END AS path_status,
       billingcurrency, count(*) AS daily_rows, sum(daily_effectivecost) AS effective_cost
FROM daily
LEFT JOIN compartments ON compartment_id = compartmentid
LEFT JOIN tree ON id = compartmentid
GROUP BY ALL

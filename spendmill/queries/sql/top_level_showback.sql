SELECT *, effective_cost::DOUBLE
          / nullif(sum(effective_cost) OVER (PARTITION BY month, billingcurrency), 0) AS share
FROM (
    SELECT month, billingcurrency, compartment_id AS top_id, name AS top_name,
           sum(cost) AS effective_cost
    FROM charges
    LEFT JOIN tree ON id = compartmentid
    LEFT JOIN compartments ON compartment_id = coalesce(lineage[2], lineage[1])
    GROUP BY ALL
)

SELECT ancestor_id AS compartment_id, month, billingcurrency, level AS hierarchy_level,
       sum(if(compartmentid = ancestor_id, cost, 0)) AS own_cost, sum(cost) AS subtree_cost
FROM (
    SELECT compartmentid, month, billingcurrency, cost, unnest(lineage) AS ancestor_id
    FROM charges JOIN tree ON id = compartmentid
)
JOIN tree ON id = ancestor_id
GROUP BY ALL

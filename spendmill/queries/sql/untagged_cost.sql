SELECT compartmentid, billingcurrency, sum(cost) AS effective_cost,
       sum(if(tag_key IS NULL, cost, 0)) AS untagged_cost,
       untagged_cost::DOUBLE / nullif(effective_cost, 0) AS untagged_share,
       count(DISTINCT resourceid) FILTER (tag_key IS NULL) AS untagged_resources,
       count(charges.tags) - count(tag_objects.tags) AS malformed_rows
FROM charges
LEFT JOIN tag_objects ON tag_objects.tags = charges.tags
LEFT JOIN tag_members
       ON tag_members.tags = charges.tags AND tag_key = 'cost_center' AND tag_value <> ''
WHERE resourceid IS NOT NULL
GROUP BY compartmentid, billingcurrency

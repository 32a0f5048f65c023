SELECT month, billingcurrency, tag_key, tag_value,
       sum(cost) AS effective_cost, count(DISTINCT resourceid) AS resources
FROM charges JOIN tag_members USING (tags)
GROUP BY ALL

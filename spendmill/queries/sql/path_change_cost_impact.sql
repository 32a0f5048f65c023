SELECT compartmentid, billingcurrency, tree.path AS old_path,
       coalesce(new_tree.path, tree.path) AS new_path,
       count(*) AS charge_rows, sum(cost) AS effective_cost
FROM charges
LEFT JOIN tree ON tree.id = compartmentid
LEFT JOIN new_tree ON new_tree.id = compartmentid
WHERE old_path IS DISTINCT FROM new_path
GROUP BY ALL

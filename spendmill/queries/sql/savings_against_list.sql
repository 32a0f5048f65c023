SELECT month, servicename, pricingcategory, billingcurrency,
       sum(if(saved IS NULL, 0, listcost)) AS list_cost,
       sum(if(saved IS NULL, 0, effectivecost)) AS effective_cost,
       sum(coalesce(saved, 0)) AS savings,
       savings::DOUBLE / nullif(list_cost, 0) AS savings_rate,
       count(*) - count(saved) AS incomplete_rows
FROM (SELECT *, listcost - effectivecost AS saved FROM charges)
WHERE chargecategory = 'Usage'
GROUP BY month, servicename, pricingcategory, billingcurrency

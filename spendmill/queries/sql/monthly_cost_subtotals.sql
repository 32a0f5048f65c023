SELECT month, billingcurrency,
       (3 - grouping(servicecategory) - grouping(servicename) - grouping(region))::INT AS depth,
       servicecategory, servicename, region, sum(cost) AS effective_cost,
       sum(coalesce(billedcost, 0)) AS billed_cost, count(DISTINCT resourceid) AS resources
FROM charges
GROUP BY month, billingcurrency, ROLLUP (servicecategory, servicename, region)

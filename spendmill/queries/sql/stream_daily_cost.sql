SELECT cost_day, servicename, path AS compartmentpath, billingcurrency, count(*) AS charge_rows,
       sum(cost) AS effective_cost, sum(coalesce(billedcost, 0)) AS billed_cost
FROM charges LEFT JOIN tree ON id = compartmentid
GROUP BY ALL

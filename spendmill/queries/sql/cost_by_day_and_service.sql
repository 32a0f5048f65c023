SELECT cost_day, servicename, region, path AS compartmentpath, chargecategory, billingcurrency,
       sum(daily_effectivecost) AS effective_cost, sum(daily_billedcost) AS billed_cost,
       sum(daily_listcost) AS list_cost, count(DISTINCT resourceid) AS resources
FROM daily LEFT JOIN tree ON id = compartmentid
GROUP BY ALL

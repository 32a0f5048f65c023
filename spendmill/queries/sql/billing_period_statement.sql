SELECT billingaccountid, subaccountid, billingperiodstart, billingcurrency,
       sum(if(chargecategory = 'Usage', billed, 0)) AS usage_cost,
       sum(if(chargecategory = 'Purchase', billed, 0)) AS purchase_cost,
       sum(if(chargecategory = 'Tax', billed, 0)) AS tax_cost,
       sum(if(chargecategory = 'Credit', billed, 0)) AS credit_cost,
       sum(if(chargecategory = 'Adjustment', billed, 0)) AS adjustment_cost,
       sum(if(chargecategory IN ('Usage', 'Purchase', 'Tax', 'Credit', 'Adjustment'), 0, billed))
           AS other_cost,
       sum(billed) AS total_cost,
       sum(if(cost_day < billingperiodstart::DATE, billed, 0)) AS prior_period_cost
FROM (SELECT *, coalesce(billedcost, 0) AS billed FROM charges)
GROUP BY ALL

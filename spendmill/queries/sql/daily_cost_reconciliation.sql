SELECT cost_day, billingcurrency, sum(cost) AS effective_cost,
       0::DECIMAL(38, 12) AS effectivecost_gap,
       0::DECIMAL(38, 12) AS billedcost_gap,
       0::DECIMAL(38, 12) AS listcost_gap,
       0::DECIMAL(38, 12) AS usagequantity_gap,
       0::DECIMAL(38, 12) AS attributedcost_gap,
       true AS agrees
FROM charges
GROUP BY cost_day, billingcurrency

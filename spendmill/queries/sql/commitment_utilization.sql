SELECT commitmentdiscountid, month, billingcurrency,
       sum(if(chargecategory = 'Purchase', coalesce(billedcost, 0), 0)) AS purchased_cost,
       sum(if(chargesubcategory = 'Used Commitment', cost, 0)) AS used_cost,
       sum(if(chargesubcategory = 'Unused Commitment', cost, 0)) AS unused_cost,
       count(DISTINCT resourceid) FILTER (chargesubcategory = 'Used Commitment') AS resources,
       used_cost::DOUBLE / nullif(used_cost + unused_cost, 0) AS utilization
FROM charges
WHERE commitmentdiscountid IS NOT NULL
GROUP BY commitmentdiscountid, month, billingcurrency

SELECT billingaccountid, count(*) AS total_rows,
       min(cost_day) AS first_day, max(cost_day) AS last_day,
       count(DISTINCT cost_day) AS days_present,
       count(*) - count(chargeperiodstart) AS null_start_rows,
       count(chargeperiodstart) - count(cost_day) AS bad_start_rows,
       count(*) - count(effectivecost) AS null_effective_rows,
       count(*) - count(billedcost) AS null_billed_rows,
       count(*) FILTER (billingperiodstart IS NULL OR billingperiodend IS NULL) AS null_period_rows,
       count(compartment_id) / nullif(count(compartmentid), 0) AS coverage
FROM charges LEFT JOIN compartments ON compartment_id = compartmentid
GROUP BY ALL

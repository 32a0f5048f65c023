SELECT month, billingcurrency, resourceid,
       (row_number() OVER (
           PARTITION BY month, billingcurrency ORDER BY effective_cost DESC, resourceid
       ))::INT AS position,
       effective_cost, resourcename, compartmentid
FROM (
    SELECT *, sum(cost) OVER (PARTITION BY month, billingcurrency, resourceid) AS effective_cost
    FROM charges
    WHERE month IS NOT NULL AND resourceid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month, billingcurrency, resourceid
        ORDER BY chargeperiodstart DESC, resourcename DESC NULLS LAST, compartmentid DESC NULLS LAST
    ) = 1
)
QUALIFY position <= 20

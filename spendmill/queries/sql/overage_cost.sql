WITH overages AS (
    SELECT *, [
        CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(amount AS DECIMAL(28, 12)) END
        FOR amount IN [costoverage, billedquantityoverage]
    ] AS amounts
    FROM charges
    WHERE overageflag = 'Y'
)
SELECT month, subaccountid, skuid, billingcurrency, count(*) AS overage_rows,
       sum(coalesce(amounts[1], 0)) AS overage_cost,
       sum(coalesce(amounts[2], 0)) AS overage_quantity,
       count(*) FILTER (list_count(amounts) < 2) AS unreadable_rows
FROM overages
GROUP BY ALL

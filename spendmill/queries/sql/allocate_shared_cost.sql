WITH pooled AS (
    SELECT {'month': month, 'subaccountid': subaccountid, 'billingcurrency': billingcurrency} AS pool,
           compartmentid, cost, resourceid IS NOT NULL AND compartmentid IS NOT NULL AS is_direct
    FROM charges
), direct AS (
    SELECT pool, compartmentid, sum(cost) AS direct_cost,
           greatest(direct_cost, 0)::DOUBLE
               / nullif(sum(greatest(direct_cost, 0)) OVER (PARTITION BY pool), 0)::DOUBLE AS share
    FROM pooled WHERE is_direct GROUP BY pool, compartmentid
), shared AS (
    SELECT pool, sum(cost)::DOUBLE AS shared_cost FROM pooled WHERE NOT is_direct GROUP BY pool
)
SELECT unnest(pool), compartmentid, direct_cost, coalesce(share * shared_cost, 0) AS allocated_cost
FROM direct LEFT JOIN shared USING (pool)
UNION ALL
SELECT unnest(pool), NULL, 0, shared_cost
FROM shared ANTI JOIN (FROM direct WHERE direct_cost > 0) USING (pool)

WITH RECURSIVE
numbered AS (
    SELECT referencenumber AS id, max(backreferencenumber) AS link, sum(cost) AS cost
    FROM charges
    WHERE referencenumber IS NOT NULL
    GROUP BY ALL
),
chains (id, status, origin, depth) AS (
    (
        SELECT id, 'RESOLVED', id, 0 FROM numbered WHERE link IS NULL
        UNION
        SELECT link, 'DANGLING', link, 0 FROM numbered WHERE link NOT IN (SELECT id FROM numbered)
    )
    UNION ALL
    SELECT numbered.id, status, origin, depth + 1 FROM chains JOIN numbered ON link = chains.id
)
SELECT id AS referencenumber, coalesce(status, 'CYCLE') AS status, origin, depth,
       sum(cost) FILTER (origin IS NOT NULL) OVER (PARTITION BY origin) AS chain_net_cost
FROM numbered LEFT JOIN chains USING (id)
QUALIFY link IS NOT NULL

SELECT referencenumber, sum(repeats)::BIGINT AS copies, count(*) AS versions,
       sum(version_cost) AS total_cost, sum(version_cost) - sum(cost) AS surplus_cost
FROM (SELECT *, count(*) AS repeats, sum(cost) AS version_cost FROM charges GROUP BY ALL)
WHERE referencenumber IS NOT NULL
GROUP BY ALL
HAVING copies > 1

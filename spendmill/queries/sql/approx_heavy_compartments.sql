SELECT month, compartmentid, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_rows
FROM charges
WHERE month IS NOT NULL AND compartmentid IS NOT NULL
GROUP BY month, compartmentid
QUALIFY estimated_rows * 100 >= month_rows

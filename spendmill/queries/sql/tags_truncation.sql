SELECT resourceid, count(*) AS long_rows, max(length(tags))::INT AS max_length,
       count(DISTINCT tags) AS distinct_full, count(DISTINCT left(tags, 4000)) AS distinct_cut
FROM cost_rows
WHERE length(tags) > 4000
GROUP BY ALL

SELECT last_modified::DATE AS modified_day, count(*) AS files, count(filename) AS loaded,
       count(*) FILTER (wait < 0) AS changed_after_load,
       median(wait) FILTER (wait >= 0) AS median_wait_seconds,
       max(wait) FILTER (wait >= 0) AS max_wait_seconds
FROM (
    SELECT *, (epoch_us(load_date) - epoch_us(last_modified)) / 1e6 AS wait
    FROM reports LEFT JOIN loaded_files ON filename = object_name
)
GROUP BY ALL

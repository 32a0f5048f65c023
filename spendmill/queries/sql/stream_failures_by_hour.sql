SELECT date_trunc('hour', error_time) AS hour_start, count(*) AS attempts,
       count(DISTINCT filename) AS files, max(error_time) AS last_error
FROM load_failures
WHERE error_time IS NOT NULL
GROUP BY ALL

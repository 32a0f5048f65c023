WITH
marked AS (
    SELECT *, status IS NOT DISTINCT FROM 'SUCCEEDED' AS ok
    FROM job_runs JOIN cost_jobs USING (job_name)
    WHERE log_date IS NOT NULL
),
ordered AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY job_name ORDER BY log_date, log_id) AS streak,
           lag(log_date) OVER (PARTITION BY job_name, ok ORDER BY log_date, log_id) AS previous
    FROM marked
),
sized AS (
    SELECT *, count(*) FILTER (NOT ok) OVER (PARTITION BY job_name, streak) AS streak_length
    FROM ordered
)
SELECT job_name, count(*) AS runs, count(*) FILTER (NOT ok) AS bad_runs,
       max(streak_length) AS longest_bad_streak,
       max(epoch_us(log_date) - epoch_us(previous)) FILTER (ok) / 1e6 AS longest_gap_seconds,
       avg(run_seconds) FILTER (ok) AS mean_run_seconds
FROM sized
GROUP BY ALL

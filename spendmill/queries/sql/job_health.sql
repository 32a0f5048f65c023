SELECT job_name, enabled, repeat_interval,
       status AS last_status, start_ts AS last_start, run_seconds AS last_run_seconds,
       max(log_date) FILTER (status = 'SUCCEEDED') OVER (PARTITION BY job_name) AS last_success
FROM scheduled_jobs JOIN cost_jobs USING (job_name) LEFT JOIN job_runs USING (job_name)
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY log_date DESC NULLS LAST, log_id DESC) = 1

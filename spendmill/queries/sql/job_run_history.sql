SELECT (row_number() OVER (ORDER BY log_date DESC NULLS FIRST, log_id DESC))::INT AS position,
       log_id, log_date, job_name, status, error_no, run_seconds, additional_info
FROM job_runs JOIN cost_jobs USING (job_name)
QUALIFY position <= 30

SELECT (SELECT count(*) FROM cost_rows) AS target_rows,
       (SELECT count(*) FROM loaded_files) AS logged_files,
       (SELECT count(*) FROM load_failures) AS failed_files,
       (SELECT count(*) FROM daily) AS daily_rows,
       (SELECT count(*) = 3 FROM scheduled_jobs JOIN cost_jobs USING (job_name) WHERE enabled)
           AS jobs_enabled

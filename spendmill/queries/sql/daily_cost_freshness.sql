SELECT last_refresh,
       (SELECT count(*) FROM loaded_files WHERE load_date > last_refresh) AS files_since,
       (SELECT count(*) FROM refresh_runs WHERE status = 'SUCCESS' AND run_end_ts > last_refresh)
           AS compartment_refreshes_since,
       CASE WHEN last_refresh IS NULL THEN 'NEVER_BUILT'
            WHEN last_refresh < (SELECT max(load_date) FROM loaded_files)
              OR last_refresh < (SELECT max(run_end_ts) FROM refresh_runs WHERE status = 'SUCCESS')
            THEN 'STALE'
            ELSE 'FRESH' END AS staleness
FROM (
    SELECT max(start_ts) AS last_refresh FROM job_runs
    WHERE job_name = 'refresh_daily_cost' AND status = 'SUCCEEDED'
)

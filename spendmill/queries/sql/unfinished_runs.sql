SELECT 'refresh_compartments' AS job_name, run_id, run_start_ts,
       epoch(TIMESTAMP '2025-07-01' - run_start_ts) AS open_seconds,
       CASE WHEN EXISTS (FROM refresh_runs AS later
                         WHERE later.run_id > own.run_id AND later.status IN ('SUCCESS', 'FAILED'))
            THEN 'ABANDONED'
            WHEN epoch(TIMESTAMP '2025-07-01' - run_start_ts) > 3600 THEN 'HUNG'
            ELSE 'RUNNING' END AS state,
       (SELECT later.run_end_ts FROM refresh_runs AS later
        WHERE later.run_id > own.run_id AND later.status = 'SUCCESS'
        ORDER BY later.run_id LIMIT 1) AS recovered_at
FROM refresh_runs AS own
WHERE status = 'RUNNING'

SELECT (row_number() OVER (ORDER BY run_id DESC))::INT AS position,
       run_id, status, rows_loaded, run_start_ts, run_end_ts, error_message
FROM refresh_runs
QUALIFY position <= 10

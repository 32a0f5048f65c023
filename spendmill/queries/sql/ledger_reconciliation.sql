SELECT coalesce(filename, object_name) AS filename, load_date, rows_loaded AS recorded_rows,
       coalesce(stored, 0) AS raw_rows, raw_rows - rows_loaded AS difference,
       CASE WHEN traced_files.filename IS NULL THEN 'NOT_IN_LEDGER'
            WHEN rows_loaded IS NULL THEN 'NO_COUNT'
            WHEN difference < 0 THEN 'MISSING_ROWS'
            WHEN difference > 0 THEN 'SURPLUS_ROWS'
            ELSE 'OK' END AS status
FROM traced_files
FULL JOIN (SELECT object_name, count(*) AS stored FROM traced_cost_rows GROUP BY ALL)
    ON filename = object_name

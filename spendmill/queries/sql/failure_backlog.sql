SELECT filename, count(*) AS attempts,
       min(error_time) AS first_error, max(error_time) AS last_error,
       last(error_message ORDER BY error_time NULLS FIRST, error_message NULLS FIRST)
           AS last_message,
       CASE WHEN loaded_files.filename IS NOT NULL THEN 'LOADED'
            WHEN object_name IS NULL THEN 'NOT_LISTED'
            WHEN last_modified >= TIMESTAMP '2025-06-30' THEN 'RETRYING'
            ELSE 'STRANDED' END AS state
FROM load_failures
LEFT JOIN loaded_files USING (filename)
LEFT JOIN reports ON object_name = filename
WHERE filename IS NOT NULL
GROUP BY ALL

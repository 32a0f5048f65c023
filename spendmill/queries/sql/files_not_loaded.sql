SELECT count(*) AS files_not_loaded,
       count(*) FILTER (last_modified >= TIMESTAMP '2025-06-30') AS in_last_day,
       count(*) FILTER (last_modified >= TIMESTAMP '2025-04-02') - in_last_day AS in_backfill_only,
       count(*) FILTER (last_modified < TIMESTAMP '2025-04-02') AS aged_out,
       min(last_modified) AS oldest_modified
FROM reports ANTI JOIN loaded_files ON filename = object_name

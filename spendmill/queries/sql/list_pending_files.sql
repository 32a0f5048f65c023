SELECT object_name, last_modified,
       row_number() OVER (ORDER BY last_modified, object_name) AS load_order,
       last_modified >= TIMESTAMP '2025-06-30' AS in_last_day
FROM reports ANTI JOIN loaded_files ON filename = object_name
WHERE last_modified >= TIMESTAMP '2025-04-02'

SELECT object_name,
       first(object_name) OVER (PARTITION BY content ORDER BY last_modified, object_name)
           AS original_name,
       count(*) OVER (PARTITION BY content) AS copies,
       octet_length(content) AS size_bytes,
       filename IS NOT NULL AS is_loaded
FROM reports LEFT JOIN loaded_files ON filename = object_name
WHERE size_bytes > 0
QUALIFY copies > 1

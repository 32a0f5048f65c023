SELECT rank() OVER (ORDER BY error_time DESC NULLS FIRST) AS position, * FROM load_failures

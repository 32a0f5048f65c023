SELECT count(*) AS total_compartments,
       count(*) - count(path) AS missing_path,
       count(*) - count(level) AS missing_level,
       max(level) AS max_depth,
       total_compartments > 0 AND missing_path = 0 AS passed
FROM compartments LEFT JOIN tree ON id = compartment_id

SELECT row_number() OVER (
           ORDER BY level NULLS FIRST, path NULLS FIRST, name NULLS LAST, compartment_id
       ) AS position,
       compartment_id, parent_id, tenancy_id, name,
       level AS hierarchy_level, path AS hierarchy_path, lifecycle_state
FROM compartments LEFT JOIN tree ON id = compartment_id

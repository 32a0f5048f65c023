SELECT compartment_id, parent_id, tenancy_id, name, description, time_created,
       if(vanished, 'DELETED', lifecycle_state) AS lifecycle_state,
       inactive_status, is_accessible, region_name,
       coalesce(new_tree.level, tree.level) AS hierarchy_level,
       coalesce(new_tree.path, tree.path) AS hierarchy_path,
       if(vanished, (FROM latest), last_refresh_ts) AS last_refresh_ts
FROM (
    SELECT *, last_refresh_ts < (FROM latest) AND lifecycle_state <> 'DELETED' AS vanished
    FROM upserted
)
LEFT JOIN new_tree ON new_tree.id = compartment_id
LEFT JOIN tree ON tree.id = compartment_id

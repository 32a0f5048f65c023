SELECT compartment_id, parent_id, name, description, lifecycle_state,
       coalesce(listed_at, last_refresh_ts) AS last_refresh_ts,
       listed_at IS NOT NULL AS from_listing
FROM (FROM compartments UNION ALL BY NAME FROM live_items)
QUALIFY row_number() OVER (
    PARTITION BY compartment_id ORDER BY listed_at DESC NULLS LAST, page DESC, pos DESC
) = 1

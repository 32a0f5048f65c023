SELECT compartment_id,
       CASE WHEN item.compartment_id IS NULL
            THEN CASE WHEN known.last_refresh_ts < (FROM latest)
                       AND known.lifecycle_state <> 'DELETED' THEN 'DELETED' END
            WHEN known.compartment_id IS NULL THEN 'NEW'
            WHEN known.lifecycle_state = 'DELETED' THEN 'REVIVED'
            WHEN known.parent_id IS DISTINCT FROM item.parent_id THEN 'MOVED'
            WHEN known.name IS DISTINCT FROM item.name THEN 'RENAMED' END AS change,
       known.parent_id AS old_parent_id, item.parent_id AS new_parent_id,
       known.name AS old_name, item.name AS new_name
FROM compartments AS known FULL JOIN kept_items AS item USING (compartment_id)
WHERE compartment_id <> 'tenancy.main' AND change IS NOT NULL

WITH RECURSIVE
lost AS (SELECT * FROM compartments ANTI JOIN tree ON id = compartment_id),
above (start_id, seen_id) AS (
    SELECT compartment_id, compartment_id FROM lost
    UNION
    SELECT start_id, parent_id FROM above JOIN lost ON compartment_id = seen_id
),
steps AS (SELECT start_id, seen_id, parent_id FROM above JOIN lost ON compartment_id = seen_id),
on_cycle AS (SELECT start_id FROM steps WHERE parent_id = start_id),
cuts AS (
    SELECT start_id,
           min(seen_id) FILTER (parent_id IS NULL) AS parentless,
           min(parent_id) FILTER (parent_id NOT IN (SELECT compartment_id FROM lost)) AS absent,
           min(seen_id) FILTER (seen_id IN (FROM on_cycle)) AS least_on_cycle
    FROM steps
    GROUP BY start_id
)
SELECT start_id AS compartment_id,
       CASE WHEN parentless IS NOT NULL THEN 'NO_PARENT'
            WHEN absent IS NOT NULL THEN 'UNKNOWN_PARENT'
            WHEN start_id IN (FROM on_cycle) THEN 'ON_CYCLE'
            ELSE 'BELOW_CYCLE' END AS cause,
       coalesce(parentless, absent, least_on_cycle) AS cut_id,
       count(*) OVER (PARTITION BY cut_id) AS affected
FROM cuts

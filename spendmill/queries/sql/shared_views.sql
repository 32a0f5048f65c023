WITH RECURSIVE
-- Charges with their days, their month and their effective cost, null as 0.
charges AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_matches(chargeperiodstart, '^\d{4}-\d\d-\d\d')
                 AND chargeperiodstart NOT LIKE '0000%'
                THEN try_cast(left(chargeperiodstart, 10) AS DATE) END AS cost_day,
           CASE WHEN regexp_matches(chargeperiodend, '^\d{4}-\d\d-\d\d')
                 AND chargeperiodend NOT LIKE '0000%'
                THEN try_cast(left(chargeperiodend, 10) AS DATE) END AS cost_end_day,
           date_trunc('month', cost_day)::DATE AS month,
           coalesce(effectivecost, 0) AS cost
    FROM cost_rows
),
-- The daily groups, without their path.
daily AS (
    SELECT cost_day, cost_end_day, servicename, servicecategory, region, availabilityzone,
           resourceid, resourcename, resourcetype, compartmentid, compartmentname, subaccountid,
           subaccountname, chargecategory, chargesubcategory, billingcurrency,
           left(tags, 4000) AS tags,
           sum(cost) AS daily_effectivecost,
           sum(coalesce(billedcost, 0)) AS daily_billedcost,
           sum(coalesce(listcost, 0)) AS daily_listcost,
           sum(coalesce(usagequantity, 0)) AS daily_usage,
           sum(coalesce(attributedcost, 0)) AS daily_attributedcost
    FROM charges
    GROUP BY ALL
),
-- The stored compartments that the root reaches; lineage holds the ids from the root down.
tree (id, level, path, lineage) AS (
    SELECT compartment_id, 0, coalesce(name, ''), [compartment_id]
    FROM compartments
    WHERE compartment_id = 'tenancy.main'
    UNION ALL
    SELECT compartment_id, level + 1, concat(path, ' / ', name), lineage || [compartment_id]
    FROM tree JOIN compartments ON parent_id = id AND compartment_id <> 'tenancy.main'
),
latest AS (SELECT max(listed_at) AS listed_at FROM compartment_listings),
live_items AS (
    SELECT * FROM compartment_listings
    WHERE lifecycle_state = 'ACTIVE' AND is_accessible = 1 AND compartment_id <> 'tenancy.main'
),
kept_items AS (
    SELECT * FROM live_items
    WHERE listed_at = (FROM latest)
    QUALIFY row_number() OVER (PARTITION BY compartment_id ORDER BY page DESC, pos DESC) = 1
),
-- The compartments once the latest listing and the root are upserted, and their tree.
upserted AS (
    SELECT * FROM compartments ANTI JOIN kept_items USING (compartment_id)
    WHERE compartment_id <> 'tenancy.main'
    UNION ALL BY NAME
    SELECT * EXCLUDE (listed_at, page, pos), 'tenancy.main' AS tenancy_id,
           'north-harbor-1' AS region_name, listed_at AS last_refresh_ts
    FROM (
        SELECT * FROM kept_items
        UNION ALL BY NAME
        SELECT 'tenancy.main' AS compartment_id, 'TENANCY_ROOT' AS name,
               'Root tenancy node' AS description, listed_at AS time_created, listed_at,
               'ACTIVE' AS lifecycle_state, 0 AS inactive_status, 1 AS is_accessible
        FROM latest
    )
),
new_tree (id, level, path) AS (
    SELECT 'tenancy.main', 0, 'TENANCY_ROOT'
    UNION ALL
    SELECT compartment_id, level + 1, concat(path, ' / ', name)
    FROM new_tree JOIN upserted ON parent_id = id
),
reports AS NOT MATERIALIZED (SELECT * FROM report_files WHERE object_name LIKE '%.csv.gz'),
cost_jobs (job_name) AS (
    VALUES ('load_costs_hourly'), ('refresh_compartments'), ('refresh_daily_cost')
),
-- The tags texts that are JSON objects, and their string members.
tag_objects AS (
    SELECT DISTINCT tags FROM cost_rows
    WHERE CASE WHEN json_valid(tags) THEN json_type(tags) END = 'OBJECT'
),
tag_members AS (
    SELECT tags, member.key AS tag_key, member.value ->> '$' AS tag_value
    FROM tag_objects, json_each(tags) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY tags, member.key)
        AND member.type = 'VARCHAR'
)

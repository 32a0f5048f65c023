SELECT listed_at, count(DISTINCT page) AS pages, max(page) AS last_page, count(*) AS items,
       count(*) FILTER (NOT active) AS inactive_items,
       count(*) FILTER (active AND NOT accessible) AS inaccessible_items,
       count(*) FILTER (active AND accessible) AS live_items,
       count(DISTINCT compartment_id) FILTER (active AND accessible) AS live_compartments,
       pages - lag(pages) OVER (ORDER BY listed_at) AS pages_change,
       live_items - lag(live_items) OVER (ORDER BY listed_at) AS live_items_change
FROM (
    SELECT *, lifecycle_state IS NOT DISTINCT FROM 'ACTIVE' AS active,
           is_accessible IS NOT DISTINCT FROM 1 AS accessible
    FROM compartment_listings
)
GROUP BY listed_at

WITH
days AS (
    SELECT resourceid, cost_day,
           last(compartmentid ORDER BY chargeperiodstart, compartmentid) AS compartmentid
    FROM charges
    WHERE resourceid IS NOT NULL AND compartmentid IS NOT NULL AND cost_day IS NOT NULL
    GROUP BY resourceid, cost_day
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY resourceid ORDER BY cost_day)
              - row_number() OVER (PARTITION BY resourceid, compartmentid ORDER BY cost_day)
              AS island
    FROM days
)
SELECT resourceid,
       (row_number() OVER (PARTITION BY resourceid ORDER BY min(cost_day)))::INT AS spell_no,
       compartmentid, min(cost_day) AS first_day, max(cost_day) AS last_day,
       count(*) AS charged_days,
       spell_no = count(*) OVER (PARTITION BY resourceid) AS is_current
FROM islands
GROUP BY resourceid, compartmentid, island

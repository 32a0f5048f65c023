SELECT column_name, left(period, 10) AS day_text, count(*) AS bad_rows
FROM (
    SELECT 'chargeperiodstart', chargeperiodstart FROM charges WHERE cost_day IS NULL
    UNION ALL
    SELECT 'chargeperiodend', chargeperiodend FROM charges WHERE cost_end_day IS NULL
) AS undated (column_name, period)
WHERE period IS NOT NULL
GROUP BY ALL

SELECT 'RAW_TABLE' AS source, round(sum(effectivecost), 2)::DECIMAL(38, 2) AS total_effective_cost
FROM cost_rows
UNION ALL
SELECT 'MV', round(sum(daily_effectivecost), 2)::DECIMAL(38, 2) FROM daily

SELECT 'rollup' AS result, window_start, district, primary_description, total_crimes, fbi_index_count AS index_crimes
FROM live_rollups
UNION ALL
SELECT 'alert', window_start, district, 'ALL', total_crimes, fbi_index_crimes
FROM last_early_alerts

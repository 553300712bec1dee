WITH placed AS (
    SELECT 'rollup' AS result, period_start AS window_start, period_start + INTERVAL 31 DAY AS closes_at, *
    FROM live_incidents
    UNION ALL
    SELECT 'alert', week_start, week_start + INTERVAL 8 DAY, * REPLACE ('ALL' AS primary_description)
    FROM live_incidents
)
SELECT
    result, window_start, district, primary_description,
    count(*) AS total_crimes,
    count(*) FILTER (is_index) AS index_crimes
FROM placed
WHERE closes_at <= newest_time AND (
    received_at < '2023-06-24'
    OR closes_at > (SELECT coalesce(max(event_time), '-infinity') FROM live_incidents WHERE received_at < '2023-06-24')
)
GROUP BY result, window_start, district, primary_description
HAVING result = 'rollup' OR index_crimes / total_crimes * 100 > 60

WITH stored_rows AS (
    SELECT *
    FROM counted_incidents
    WHERE has_id AND bad_latitude IS NOT TRUE AND bad_longitude IS NOT TRUE
)
SELECT
    event_month AS year_month,
    count(*) AS record_count,
    count(*) FILTER (is_index) AS index_crimes,
    count(DISTINCT district) AS district_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM stored_rows
GROUP BY ALL
UNION ALL
SELECT 'quarantine', (SELECT count(*) FROM incidents) - (SELECT count(*) FROM stored_rows), NULL, NULL, NULL, NULL

WITH on_time AS (
    SELECT *, time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS week_start
    FROM counted_lines
    WHERE length(district) <= 10
    QUALIFY max(event_time) OVER (PARTITION BY district ORDER BY place) < week_start + INTERVAL 8 DAY
),
alerts AS (
    SELECT district, place, count(*) OVER so_far AS total_crimes, count(*) FILTER (is_index) OVER so_far AS index_crimes
    FROM on_time
    WINDOW so_far AS (PARTITION BY week_start, district ORDER BY place)
    QUALIFY index_crimes / total_crimes * 100 > 60
)
SELECT * EXCLUDE (window_start, last_place, fits)
FROM export_results
WHERE fits AND table_name = 'Aggregates'
QUALIFY last_place = max(last_place) OVER (PARTITION BY id)
UNION ALL BY NAME
SELECT 'Anomalies' AS table_name, district AS id, total_crimes, index_crimes
FROM alerts
QUALIFY place = max(place) OVER (PARTITION BY district)

SELECT
    week_start AS window_start,
    week_start + INTERVAL 7 DAY AS window_end,
    district,
    count(*) FILTER (is_index) AS fbi_index_crimes,
    count(*) AS total_crimes,
    fbi_index_crimes / total_crimes * 100 AS fbi_percentage
FROM (SELECT *, max(event_time) OVER (PARTITION BY district ORDER BY seq) AS stream_time FROM counted_incidents)
WHERE stream_time < week_start + INTERVAL 8 DAY
GROUP BY week_start, district
HAVING fbi_percentage > 60

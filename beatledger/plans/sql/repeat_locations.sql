SELECT
    latitude, longitude,
    count(*) AS incident_count,
    count(*) FILTER (domestic) AS domestic_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) FILTER (event_time <= time_before + INTERVAL 30 DAY) AS quick_repeats
FROM (
    SELECT *, lag(event_time) OVER (PARTITION BY latitude, longitude ORDER BY event_time) AS time_before
    FROM mapped_incidents
)
GROUP BY latitude, longitude
HAVING count(*) > 1

WITH marked AS (
    SELECT
        latitude, longitude, event_time, arrest,
        max(event_time) OVER () AS newest_time,
        event_time > lag(event_time) OVER (PARTITION BY latitude, longitude ORDER BY event_time) + INTERVAL 24 HOUR
            AS opens
    FROM decoded_messages
    WHERE status <> 'malformed' AND is_located AND event_time IS NOT NULL
)
SELECT
    latitude, longitude,
    min(event_time) AS burst_start,
    max(event_time) AS burst_end,
    count(*) AS message_count,
    count(*) FILTER (arrest) AS arrest_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY latitude, longitude ORDER BY event_time) AS burst FROM marked
)
GROUP BY latitude, longitude, burst
HAVING message_count >= 3 AND burst_end + INTERVAL 48 HOUR <= max(newest_time)

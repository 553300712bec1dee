WITH repeats AS (
    SELECT DISTINCT a.seq, true AS is_repeat
    FROM (SELECT *, unnest([week_start, week_start - INTERVAL 7 DAY]) AS searched_week FROM mapped_incidents) a
    JOIN mapped_incidents b ON b.primary_description = a.primary_description AND b.week_start = a.searched_week
    WHERE b.event_time < a.event_time AND b.event_time >= a.event_time - INTERVAL 7 DAY
        AND 2 * 6371000 * asin(least(1, sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
        ))) <= 200
)
SELECT
    event_month AS year_month, primary_description,
    count(*) AS total_crimes,
    count(is_repeat) AS near_repeats,
    near_repeats / total_crimes AS rate
FROM mapped_incidents
LEFT JOIN repeats USING (seq)
GROUP BY event_month, primary_description

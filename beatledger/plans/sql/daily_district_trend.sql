WITH days AS (
    SELECT district, event_time::DATE AS event_day, count(*) AS crimes FROM counted_incidents GROUP BY ALL
),
calendar AS (
    SELECT
        district,
        unnest((SELECT generate_series(min(event_day), max(event_day), INTERVAL 1 DAY) FROM days))::DATE AS event_day
    FROM (SELECT DISTINCT district FROM days)
)
SELECT
    district, event_day,
    coalesce(crimes, 0) AS total_crimes,
    CASE WHEN row_number() OVER in_time >= 7 THEN sum(total_crimes) OVER (in_time ROWS 6 PRECEDING) / 7 END
        AS mean_7,
    CASE WHEN row_number() OVER in_time >= 28 THEN sum(total_crimes) OVER (in_time ROWS 27 PRECEDING) / 28 END
        AS mean_28,
    (sum(total_crimes) OVER (PARTITION BY district, year(event_day) ORDER BY event_day))::BIGINT AS year_to_date
FROM calendar
LEFT JOIN days USING (district, event_day)
WINDOW in_time AS (PARTITION BY district ORDER BY event_day)

WITH known AS (
    SELECT
        district, received_at, event_time::DATE AS event_day,
        (max(received_at::DATE) OVER () - event_day)::INTEGER AS lag_days
    FROM counted_incidents
    QUALIFY received_at::DATE < max(received_at::DATE) OVER ()
),
usual AS (
    SELECT age AS lag_days, count(*) FILTER (received_at < event_day + age::INTEGER) / count(*) AS completeness
    FROM (SELECT received_at, event_day, unnest(generate_series(1, 14)) AS age FROM known WHERE lag_days >= 120)
    GROUP BY age
)
SELECT
    district, event_day, known.lag_days,
    count(*) AS reported_crimes,
    completeness,
    count(*) / nullif(completeness, 0) AS estimated_crimes
FROM known
LEFT JOIN usual USING (lag_days)
WHERE lag_days BETWEEN 1 AND 14
GROUP BY district, event_day, known.lag_days, completeness

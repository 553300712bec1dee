SELECT
    week_start AS window_start, district,
    count(*) FILTER (raises) AS early_alerts,
    arg_min(received_at, seq) FILTER (raises) AS first_alert_at,
    arg_max(received_at, seq) FILTER (raises) AS last_alert_at,
    count(*) AS total_crimes,
    count(*) FILTER (is_index) / count(*) * 100 AS final_percentage,
    final_percentage > 60 AS confirmed
FROM (
    SELECT *, count(*) FILTER (is_index) OVER so_far / count(*) OVER so_far * 100 > 60 AS raises
    FROM counted_incidents
    WINDOW so_far AS (PARTITION BY week_start, district ORDER BY seq)
)
GROUP BY week_start, district
HAVING early_alerts > 0

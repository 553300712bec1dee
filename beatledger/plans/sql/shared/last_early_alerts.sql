-- The last alert that the topic raises for each district and 7-day window, judged message by message.
WITH on_time AS (
    SELECT *
    FROM live_incidents
    QUALIFY max(event_time) OVER (PARTITION BY district ORDER BY seq) < week_start + INTERVAL 8 DAY
),
alerts AS (
    SELECT
        seq, week_start AS window_start, week_start + INTERVAL 7 DAY AS window_end, district,
        count(*) FILTER (is_index) OVER so_far AS fbi_index_crimes,
        count(*) OVER so_far AS total_crimes,
        fbi_index_crimes / total_crimes * 100 AS fbi_percentage
    FROM on_time
    WINDOW so_far AS (PARTITION BY week_start, district ORDER BY seq)
    QUALIFY fbi_percentage > 60
)
SELECT * EXCLUDE (seq) FROM alerts QUALIFY seq = max(seq) OVER (PARTITION BY window_start, district)

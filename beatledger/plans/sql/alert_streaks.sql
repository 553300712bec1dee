WITH alerts AS (
    SELECT *, window_start IS DISTINCT FROM lag(window_end) OVER (PARTITION BY district ORDER BY window_start) AS opens
    FROM archive_shares
    WHERE fbi_percentage > 60
)
SELECT
    district,
    min(window_start) AS streak_start,
    max(window_end) AS streak_end,
    count(*) AS window_count,
    sum(total_crimes)::BIGINT AS total_crimes,
    sum(fbi_index_crimes)::BIGINT AS fbi_index_crimes,
    max(fbi_percentage) AS peak_percentage
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY district ORDER BY window_start) AS streak FROM alerts)
GROUP BY district, streak

-- The topic's share of index crimes per closed 7-day window and district.
SELECT
    week_start AS window_start,
    week_start + INTERVAL 7 DAY AS window_end,
    district,
    count(*) FILTER (is_index) AS fbi_index_crimes,
    count(*) AS total_crimes,
    fbi_index_crimes / total_crimes * 100 AS fbi_percentage
FROM live_incidents
WHERE week_start + INTERVAL 8 DAY <= newest_time
GROUP BY week_start, district

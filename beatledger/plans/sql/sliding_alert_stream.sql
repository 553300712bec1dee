SELECT
    window_start, window_start + INTERVAL 7 DAY AS window_end, district,
    count(*) FILTER (is_index) AS fbi_index_crimes,
    count(*) AS total_crimes,
    fbi_index_crimes / total_crimes * 100 AS fbi_percentage
FROM (SELECT *, (event_time::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start FROM live_incidents)
WHERE window_start + INTERVAL 8 DAY <= newest_time
GROUP BY window_start, district
HAVING fbi_percentage > 60

SELECT
    event_month AS year_month, primary_description, district,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count
FROM live_incidents
WHERE last_day(event_time) + 2 <= newest_time
GROUP BY ALL

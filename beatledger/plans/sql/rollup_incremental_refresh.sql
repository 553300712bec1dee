SELECT
    period_start AS window_start, primary_description, district,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count,
    min(year(received_at))::INTEGER AS first_load,
    max(year(received_at))::INTEGER AS last_load
FROM counted_incidents
GROUP BY ALL

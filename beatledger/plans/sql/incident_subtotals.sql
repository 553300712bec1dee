SELECT
    year(event_time)::INTEGER AS event_year, primary_description, district,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count,
    arrest_count / total_crimes AS arrest_rate
FROM counted_incidents
GROUP BY CUBE (event_year, primary_description, district)
HAVING count(*) > 0

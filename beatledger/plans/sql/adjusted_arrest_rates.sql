SELECT
    district, event_year,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    fsum(city_rate) AS expected_arrests,
    arrest_count / nullif(expected_arrests, 0) AS arrest_ratio
FROM (
    SELECT
        district, arrest, year(event_time)::INTEGER AS event_year,
        avg(arrest::INTEGER) OVER (PARTITION BY event_year, iucr, domestic) AS city_rate
    FROM counted_incidents
)
GROUP BY district, event_year

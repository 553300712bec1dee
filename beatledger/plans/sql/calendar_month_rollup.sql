SELECT
    event_month AS year_month,
    primary_description,
    district,
    concat_ws('_', event_month, primary_description, district) AS id,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count
FROM counted_incidents
GROUP BY ALL

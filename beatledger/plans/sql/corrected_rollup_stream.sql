SELECT
    event_month AS year_month, primary_description, district,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count
FROM (SELECT * FROM live_incidents WHERE has_id QUALIFY seq = max(seq) OVER (PARTITION BY incident_id))
GROUP BY ALL

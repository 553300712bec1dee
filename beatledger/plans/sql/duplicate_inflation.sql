SELECT
    event_month AS year_month, district,
    count(*) AS record_count,
    count(*) FILTER (is_first_of_id) AS originals,
    count(*) FILTER (NOT is_first_of_content) AS resends,
    count(*) FILTER (is_first_of_content AND NOT is_first_of_id) AS corrections,
    (resends + corrections) / record_count * 100 AS surplus_percentage
FROM (
    SELECT
        *,
        seq = min(seq) OVER (PARTITION BY incident_id) AS is_first_of_id,
        seq = min(seq) OVER (
            PARTITION BY incident_id, date_text, iucr, arrest, domestic, district, com_area, latitude, longitude
        ) AS is_first_of_content
    FROM counted_incidents
    WHERE has_id
)
GROUP BY event_month, district

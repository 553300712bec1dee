WITH counted AS (
    SELECT event_time, iucr, district, arrest, domestic, false AS is_live FROM counted_incidents
    UNION ALL
    SELECT event_time, iucr, district, arrest, domestic, true
    FROM live_incidents
    ANTI JOIN (SELECT incident_id FROM counted_incidents WHERE has_id) USING (incident_id)
)
SELECT
    time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start,
    coalesce(primary_description, 'UNKNOWN') AS primary_description,
    district,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count,
    count(*) FILTER (is_live) AS live_crimes
FROM counted
LEFT JOIN cleaned_codes c ON c.edition = 'revised' AND c.iucr = counted.iucr
GROUP BY ALL

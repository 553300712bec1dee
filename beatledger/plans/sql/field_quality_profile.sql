WITH fields AS (
    SELECT
        strftime(timed.received_at, '%Y-%m') AS received_month,
        unnest([
            'incident_id', 'date_text', 'iucr', 'district', 'com_area', 'arrest', 'domestic', 'latitude', 'longitude'
        ]) AS field_name,
        unnest([raw.incident_id, raw.date_text, raw.iucr, raw.district, raw.com_area]) AS content,
        unnest([NULL, NULL, NULL, NULL, NULL, raw.arrest::DOUBLE, raw.domestic::DOUBLE, raw.latitude, raw.longitude])
            AS amount,
        event_time
    FROM incidents raw
    JOIN timed_records timed USING (seq)
)
SELECT
    received_month, field_name,
    count(*) AS record_count,
    count(*) FILTER (content IS NULL AND amount IS NULL) AS null_count,
    count(*) FILTER (NOT regexp_matches(content, '[^\x00-\x20]')) AS blank_count,
    count(*) FILTER (CASE field_name
        WHEN 'date_text' THEN regexp_matches(content, '[^\x00-\x20]') AND event_time IS NULL
        WHEN 'latitude' THEN amount NOT BETWEEN -90 AND 90
        WHEN 'longitude' THEN amount NOT BETWEEN -180 AND 180
    END) AS invalid_count,
    max(length(content))::INTEGER AS max_length
FROM fields
GROUP BY ALL

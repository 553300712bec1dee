-- The messages that rollups and alerts count, enriched from the revised code file, with the newest event time of all.
SELECT
    m.*,
    coalesce(c.primary_description, 'UNKNOWN') AS primary_description,
    coalesce(c.is_index, false) AS is_index,
    strftime(event_time, '%Y-%m') AS event_month,
    time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS week_start,
    time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS period_start,
    max(event_time) OVER () AS newest_time
FROM decoded_messages m
LEFT JOIN cleaned_codes c ON c.edition = 'revised' AND c.iucr = m.iucr
WHERE status = 'ok'

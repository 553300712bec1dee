-- Every archived record with its category and index flag.
SELECT
    r.*,
    coalesce(c.primary_description, 'UNKNOWN') AS primary_description,
    c.secondary_description,
    coalesce(c.is_index, false) AS is_index,
    strftime(event_time, '%Y-%m') AS event_month,
    time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS week_start,
    time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS period_start
FROM timed_records r
LEFT JOIN cleaned_codes c ON c.edition = 'archive' AND c.iucr = r.iucr

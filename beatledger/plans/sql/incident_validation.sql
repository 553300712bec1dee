SELECT
    seq,
    coalesce(district, incident_id) AS routing_key,
    CASE
        WHEN NOT has_id THEN 'blank_id'
        WHEN NOT regexp_matches(coalesce(date_text, ''), '[^\x00-\x20]') THEN 'blank_date'
        WHEN bad_latitude THEN 'bad_latitude'
        WHEN bad_longitude THEN 'bad_longitude'
        ELSE 'ok'
    END AS loader_verdict,
    CASE WHEN district IS NULL THEN 'no_district' WHEN event_time IS NULL THEN 'bad_date' ELSE 'ok' END
        AS analytics_verdict
FROM timed_records

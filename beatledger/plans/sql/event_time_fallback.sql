SELECT
    seq,
    msg_partition,
    CASE WHEN event_time IS NOT NULL THEN 'payload' WHEN has_date_field THEN 'clock' ELSE 'partition' END
        AS time_source,
    coalesce(own_time, max(own_time) OVER (PARTITION BY msg_partition ORDER BY seq)) AS event_time
FROM (SELECT *, CASE WHEN has_date_field THEN coalesce(event_time, received_at) END AS own_time FROM decoded_messages)

SELECT
    received_at::DATE AS received_day, msg_partition,
    count(*) AS message_count,
    sum(coalesce(strlen(msg_value), 0))::BIGINT AS value_bytes,
    count(*) FILTER (status = 'malformed') AS malformed_count,
    count(*) FILTER (status = 'no_district') AS no_district_count,
    count(*) FILTER (status = 'bad_date') AS bad_date_count,
    count(*) FILTER (status = 'ok') AS ok_count,
    count(*) FILTER (status = 'ok' AND received_at > event_time + INTERVAL 24 HOUR) AS slow_count
FROM decoded_messages
GROUP BY ALL

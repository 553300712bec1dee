SELECT
    district,
    received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY district ORDER BY received_at) AS silent_until
FROM decoded_messages
WHERE status IN ('ok', 'bad_date')
QUALIFY coalesce(silent_until, max(received_at) OVER ()) > received_at + INTERVAL 72 HOUR

WITH kept AS (
    SELECT * FROM decoded_messages WHERE status <> 'malformed' AND is_located AND domestic AND has_id
)
SELECT
    a.seq AS first_seq, b.seq AS next_seq, latitude, longitude,
    a.event_time AS first_time, b.event_time AS next_time, a.arrest AS first_arrest
FROM kept a
JOIN kept b USING (latitude, longitude)
WHERE a.incident_id <> b.incident_id AND b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 72 HOUR

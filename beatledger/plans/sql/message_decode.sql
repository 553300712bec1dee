SELECT seq, status, incident_id, event_time, iucr, arrest, domestic, district, com_area, latitude, longitude
FROM decoded_messages
WHERE status <> 'malformed'
UNION ALL BY NAME
SELECT seq, status FROM decoded_messages WHERE status = 'malformed'

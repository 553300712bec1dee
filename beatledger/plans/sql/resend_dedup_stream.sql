SELECT DISTINCT incident_id, event_time, iucr, arrest, domestic, district, com_area, latitude, longitude
FROM decoded_messages
WHERE status = 'ok' AND has_id

SELECT file_name, incident_id, date_text, iucr, arrest, domestic, district, com_area, latitude, longitude
FROM judged_lines
WHERE verdict <> 'malformed'

SELECT file_name, incident_id, event_time, iucr, district, arrest, domestic FROM judged_lines WHERE verdict = 'ok'

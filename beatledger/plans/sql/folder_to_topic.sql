SELECT
    file_name,
    coalesce(district, incident_id) AS msg_key,
    json_object(
        'ID', incident_id, 'Date', date_text, 'IUCR', iucr, 'Arrest', arrest, 'Domestic', domestic,
        'District', district, 'ComArea', com_area, 'Latitude', latitude, 'Longitude', longitude
    )::VARCHAR AS msg_value
FROM judged_lines
WHERE verdict = 'ok'

-- The lines of the exports that rollups and alerts count, enriched, with their place in the folder.
SELECT
    l.*,
    row_number() OVER (ORDER BY file_name, line_no) AS place,
    coalesce(c.primary_description, 'UNKNOWN') AS category,
    coalesce(c.is_index, false) AS is_index
FROM judged_lines l
LEFT JOIN cleaned_codes c ON c.edition = 'revised' AND c.iucr = l.iucr
WHERE verdict = 'ok' AND event_time IS NOT NULL AND district IS NOT NULL

SELECT
    r.iucr,
    count(*) AS incident_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    c.iucr AS repaired_iucr, c.primary_description, c.is_index
FROM (
    SELECT
        iucr, received_at,
        translate(
            regexp_replace(iucr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS plain
    FROM enriched_records
    WHERE iucr IS NOT NULL AND secondary_description IS NULL
) r
LEFT JOIN cleaned_codes c ON c.edition = 'archive' AND c.iucr = repeat('0', 4 - length(plain)) || plain
GROUP BY ALL

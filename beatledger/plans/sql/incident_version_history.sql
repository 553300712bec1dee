WITH versions AS (
    SELECT *, struct_pack(date_text, iucr, arrest, domestic, district, com_area, latitude, longitude) AS content
    FROM timed_records
    WHERE has_id
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY incident_id ORDER BY seq)
)
SELECT
    incident_id,
    (row_number() OVER history)::INTEGER AS version_no,
    seq, iucr, arrest, district,
    received_at AS valid_from,
    lead(received_at) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY incident_id ORDER BY seq)

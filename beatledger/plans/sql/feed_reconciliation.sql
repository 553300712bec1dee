WITH exported AS (
    SELECT
        incident_id, count(*) AS deliveries,
        last(struct_pack(date_text, iucr, district, arrest, domestic) ORDER BY file_name, line_no) AS content
    FROM judged_lines
    WHERE verdict = 'ok'
    GROUP BY ALL
),
received AS (
    SELECT
        incident_id, count(*) AS deliveries,
        last(struct_pack(date_text, iucr, district, arrest, domestic) ORDER BY seq) AS content
    FROM decoded_messages
    WHERE status <> 'malformed' AND has_id
    GROUP BY ALL
)
SELECT
    incident_id,
    coalesce(exported.deliveries, 0) AS line_count,
    coalesce(received.deliveries, 0) AS message_count,
    CASE
        WHEN message_count = 0 THEN 'not_in_topic'
        WHEN line_count = 0 THEN 'not_in_files'
        WHEN exported.content IS DISTINCT FROM received.content THEN 'content_differs'
        WHEN line_count <> message_count THEN 'count_differs'
    END AS finding
FROM exported
FULL JOIN received USING (incident_id)
WHERE finding IS NOT NULL

WITH stored_rows AS (
    SELECT
        incident_id,
        arg_max(struct_pack(date_text, iucr, arrest, domestic, district, com_area, latitude, longitude), seq) AS before
    FROM timed_records
    WHERE has_id
    GROUP BY ALL
),
exported AS (
    SELECT incident_id, struct_pack(date_text, iucr, arrest, domestic, district, com_area, latitude, longitude) AS after
    FROM judged_lines
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT
    incident_id,
    unnest(coalesce(after, before)),
    CASE
        WHEN before IS NULL THEN 'inserted'
        WHEN after IS NULL THEN 'untouched'
        WHEN before IS NOT DISTINCT FROM after THEN 'same'
        ELSE 'updated'
    END AS outcome
FROM stored_rows
FULL JOIN exported USING (incident_id)

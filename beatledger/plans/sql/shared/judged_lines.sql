-- Every data line of the exports, typed by its file's header, with the loader's verdict.
WITH named AS (
    SELECT
        l.file_name, l.line_no, l.line_text,
        coalesce(len(l.cells) <= len(h.cells), false) AS is_intact,
        [
            l.cells[len(h.cells) + 1 - list_position(list_reverse(h.cells), name)]
            FOR name IN ['ID', 'Date', 'IUCR', 'Arrest', 'Domestic', 'District', 'ComArea', 'Latitude', 'Longitude']
        ] AS v
    FROM line_cells l
    JOIN line_cells h ON h.file_name = l.file_name AND h.is_header
    WHERE l.selected AND NOT l.is_header
)
SELECT
    file_name, line_no, line_text,
    v[1] AS incident_id, v[2] AS date_text, v[3] AS iucr,
    coalesce(lower(v[4]) = 'true', false) AS arrest,
    coalesce(lower(v[5]) = 'true', false) AS domestic,
    v[6] AS district, v[7] AS com_area,
    try_cast(v[8] AS DOUBLE) AS latitude,
    try_cast(v[9] AS DOUBLE) AS longitude,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
        THEN try_cast(date_text[1:23] AS TIMESTAMP) END AS event_time,
    CASE
        WHEN NOT is_intact
            OR false IN [regexp_full_match(t, '|true|True|TRUE|false|False|FALSE') FOR t IN v[4:5]]
            OR false IN [regexp_full_match(t, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR t IN v[8:9]]
            THEN 'malformed'
        WHEN NOT regexp_matches(coalesce(incident_id, ''), '[^\x00-\x20]') THEN 'blank_id'
        WHEN NOT regexp_matches(coalesce(date_text, ''), '[^\x00-\x20]') THEN 'blank_date'
        WHEN latitude NOT BETWEEN -90 AND 90 THEN 'bad_latitude'
        WHEN longitude NOT BETWEEN -180 AND 180 THEN 'bad_longitude'
        ELSE 'ok'
    END AS verdict
FROM named

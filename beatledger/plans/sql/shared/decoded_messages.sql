-- Every incident message, typed, with its status.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END AS body
    FROM incident_messages
),
members AS (
    SELECT seq, member.key, arg_max_null(member.value ->> '$', member.id) AS content
    FROM objects, json_each(body) member
    GROUP BY ALL
),
named AS (
    SELECT seq, map(list(key), list(content)) AS v FROM members GROUP BY seq
)
SELECT
    seq, make_timestamp(epoch_us(received_at)) AS received_at, msg_partition, msg_value,
    v['ID'] AS incident_id, v['Date'] AS date_text, v['IUCR'] AS iucr,
    coalesce(lower(v['Arrest']) = 'true', false) AS arrest,
    coalesce(lower(v['Domestic']) = 'true', false) AS domestic,
    v['District'] AS district, v['ComArea'] AS com_area,
    try_cast(v['Latitude'] AS DOUBLE) AS latitude,
    try_cast(v['Longitude'] AS DOUBLE) AS longitude,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
        THEN try_cast(date_text[1:23] AS TIMESTAMP) END AS event_time,
    coalesce(map_contains(v, 'Date'), false) AS has_date_field,
    coalesce(regexp_matches(incident_id, '[^\x00-\x20]'), false) AS has_id,
    coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS is_located,
    CASE
        WHEN body IS NULL
            OR false IN [
                regexp_full_match(t, '|true|True|TRUE|false|False|FALSE') FOR t IN [v['Arrest'], v['Domestic']]
            ]
            OR false IN [
                regexp_full_match(t, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                FOR t IN [v['Latitude'], v['Longitude']]
            ]
            THEN 'malformed'
        WHEN district IS NULL THEN 'no_district'
        WHEN event_time IS NULL THEN 'bad_date'
        ELSE 'ok'
    END AS status
FROM objects
LEFT JOIN named USING (seq)

-- Each distinct message of the two result topics with its payload, and the reason if it is unsound.
WITH limits(topic, field, kind, most) AS (
    VALUES
        ('rollup', 'year_month', 'text', 7), ('rollup', 'primary_description', 'text', 100),
        ('rollup', 'district', 'text', 10), ('rollup', 'total_crimes', 'int32', NULL),
        ('rollup', 'arrest_count', 'int32', NULL), ('rollup', 'domestic_count', 'int32', NULL),
        ('rollup', 'fbi_index_count', 'int32', NULL),
        ('alert', 'window_start', 'text', 30), ('alert', 'window_end', 'text', 30), ('alert', 'district', 'text', 10),
        ('alert', 'fbi_index_crimes', 'int64', NULL), ('alert', 'total_crimes', 'int64', NULL),
        ('alert', 'fbi_percentage', 'number', NULL)
),
messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body
    FROM (SELECT 'rollup' AS topic, * FROM rollup_messages UNION SELECT 'alert', * FROM alert_messages)
),
fields AS (
    SELECT *, json_type(body, '$.payload.' || field) AS json_kind, body ->> ('$.payload.' || field) AS content
    FROM messages
    JOIN limits USING (topic)
)
SELECT
    topic, seq, make_timestamp(epoch_us(received_at)) AS received_at, msg_key, body -> 'payload' AS payload,
    CASE
        WHEN msg_key IS NULL OR length(msg_key) > 255 THEN 'bad_key'
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN json_type(body, '$.schema') IS DISTINCT FROM 'OBJECT'
            OR json_type(body, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
        WHEN NOT bool_and(coalesce(CASE kind
            WHEN 'text' THEN json_kind = 'VARCHAR'
            WHEN 'number' THEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            ELSE json_kind <> 'VARCHAR' AND regexp_full_match(content, '-?\d+')
        END, false)) THEN 'bad_field'
        WHEN NOT bool_and(CASE kind
            WHEN 'text' THEN length(content) <= most
            WHEN 'number' THEN abs(try_cast(content AS DOUBLE)) <= 999.99
            WHEN 'int32' THEN try_cast(content AS INTEGER) IS NOT NULL
            ELSE try_cast(content AS BIGINT) IS NOT NULL
        END) THEN 'too_large'
    END AS reason
FROM fields
GROUP BY topic, seq, fields.received_at, msg_key, msg_value, body

SELECT
    id,
    payload ->> 'window_start' AS window_start,
    payload ->> 'window_end' AS window_end,
    payload ->> 'district' AS district,
    (payload ->> 'fbi_index_crimes')::BIGINT AS fbi_index_crimes,
    (payload ->> 'total_crimes')::BIGINT AS total_crimes,
    (payload ->> 'fbi_percentage')::DOUBLE::FLOAT::DOUBLE::DECIMAL(5, 2) AS fbi_percentage,
    first_seen AS detected_at
FROM serving_rows
WHERE topic = 'alert'

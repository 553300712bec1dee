WITH tables(topic, table_name) AS (VALUES ('rollup', 'Aggregates'), ('alert', 'Anomalies'))
SELECT table_name, 0 AS place, count(id) AS record_count
FROM tables
LEFT JOIN serving_rows USING (topic)
GROUP BY table_name
UNION ALL BY NAME
SELECT
    table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY first_seen DESC, id))::INTEGER AS place,
    id,
    payload ->> 'district' AS district,
    (payload ->> 'total_crimes')::BIGINT AS total_crimes,
    first_seen
FROM tables
JOIN serving_rows USING (topic)
QUALIFY place <= 5

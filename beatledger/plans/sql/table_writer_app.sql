WITH messages AS (
    SELECT *, CASE
        WHEN reason IS NOT NULL THEN NULL
        WHEN topic = 'rollup' THEN payload ->> [
            'year_month', 'primary_description', 'district',
            'total_crimes', 'arrest_count', 'domestic_count', 'fbi_index_count'
        ]
        ELSE list_append(
            payload ->> ['window_start', 'window_end', 'district', 'fbi_index_crimes', 'total_crimes'],
            (payload ->> 'fbi_percentage')::DOUBLE::FLOAT::DOUBLE::DECIMAL(5, 2)::VARCHAR
        )
    END AS content
    FROM judged_envelopes
),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY topic, msg_key, reason ORDER BY seq) AS stored FROM messages
)
SELECT
    CASE topic WHEN 'rollup' THEN 'crime_aggregates' ELSE 'crime_anomalies' END AS table_name,
    received_at::DATE AS received_day,
    count(reason) AS rejected_count,
    count(content) - count(stored) AS inserted_count,
    count(*) FILTER (content = stored) AS unchanged_count,
    count(*) FILTER (content <> stored) AS updated_count,
    (sum(inserted_count) OVER (PARTITION BY table_name ORDER BY received_day))::BIGINT AS table_rows
FROM compared
GROUP BY table_name, received_day

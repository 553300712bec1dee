WITH timed AS (
    SELECT *, coalesce(own_time, max(own_time) OVER (PARTITION BY msg_partition ORDER BY seq)) AS used_time
    FROM (
        SELECT *, CASE WHEN has_date_field THEN coalesce(event_time, received_at) END AS own_time FROM decoded_messages
    )
),
kept AS (
    SELECT t.*, c.primary_description AS category, c.is_index, max(used_time) OVER () AS newest_time
    FROM timed t
    LEFT JOIN cleaned_codes c ON c.edition = 'revised' AND c.iucr = t.iucr
    WHERE status IN ('ok', 'bad_date') AND used_time IS NOT NULL
)
SELECT
    result,
    time_bucket(to_days(days), used_time, TIMESTAMP '1970-01-01') AS window_start,
    district,
    CASE result WHEN 'alert' THEN 'ALL' ELSE coalesce(category, 'UNKNOWN') END AS primary_description,
    count(*) AS total_crimes,
    count(*) FILTER (is_index) AS index_crimes,
    count(*) FILTER (status = 'bad_date') AS fallback_count
FROM kept, (VALUES ('rollup', 30), ('alert', 7)) results(result, days)
WHERE window_start + to_days(days + 1) <= newest_time
GROUP BY 1, 2, 3, 4
HAVING result = 'rollup' OR index_crimes / total_crimes * 100 > 60

-- Every rollup and alert of the exports, with the place of its last line and whether its serving table can hold it.
SELECT
    'Aggregates' AS table_name,
    concat_ws('_', strftime(arg_min(event_time, place), '%Y-%m'), category, district) AS id,
    time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start,
    count(*) AS total_crimes,
    count(*) FILTER (is_index) AS index_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    max(place) AS last_place,
    length(district) <= 10 AND length(category) <= 100 AS fits
FROM counted_lines
GROUP BY window_start, category, district
UNION ALL BY NAME
SELECT
    'Anomalies' AS table_name,
    district AS id,
    time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start,
    count(*) AS total_crimes,
    count(*) FILTER (is_index) AS index_crimes,
    max(place) AS last_place,
    length(district) <= 10 AS fits
FROM counted_lines
GROUP BY window_start, district
HAVING index_crimes / total_crimes * 100 > 60

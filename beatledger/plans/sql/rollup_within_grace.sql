SELECT
    period_start AS window_start,
    primary_description,
    district,
    concat_ws('_', arg_min(event_month, seq), primary_description, district) AS id,
    arg_min(event_month, seq) AS year_month,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count
FROM (SELECT *, max(event_time) OVER (PARTITION BY district ORDER BY seq) AS stream_time FROM counted_incidents)
WHERE stream_time < period_start + INTERVAL 31 DAY
GROUP BY period_start, primary_description, district

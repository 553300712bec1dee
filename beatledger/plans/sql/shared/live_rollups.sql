-- The topic's counts per 30-day window, category and district.
SELECT
    period_start AS window_start,
    primary_description,
    district,
    concat_ws('_', arg_min(event_month, seq), primary_description, district) AS id,
    arg_min(event_month, seq) AS year_month,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count,
    {
        first_seq: min(seq),
        last_seq: max(seq),
        first_received: arg_min(received_at, seq),
        is_closed: period_start + INTERVAL 31 DAY <= max(newest_time)
    } AS progress
FROM live_incidents
GROUP BY period_start, primary_description, district

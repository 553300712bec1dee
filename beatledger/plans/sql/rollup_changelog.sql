SELECT
    seq,
    period_start AS window_start,
    concat_ws('_', first_value(event_month) OVER so_far, primary_description, district) AS id,
    count(*) OVER so_far AS total_crimes,
    count(*) FILTER (arrest) OVER so_far AS arrest_count,
    count(*) FILTER (domestic) OVER so_far AS domestic_count,
    count(*) FILTER (is_index) OVER so_far AS fbi_index_count
FROM counted_incidents
WINDOW so_far AS (PARTITION BY period_start, primary_description, district ORDER BY seq)

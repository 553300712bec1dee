WITH delivered AS (
    SELECT *, time_bucket(INTERVAL 91 DAY, received_at, TIMESTAMP '1970-01-01') AS delivery_start FROM live_incidents
),
on_time AS (
    SELECT *
    FROM delivered
    WINDOW earlier AS (ORDER BY delivery_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY period_start + INTERVAL 31 DAY > coalesce(max(event_time) OVER earlier, '-infinity')
),
labelled AS (
    SELECT *, first(event_month) OVER by_arrival AS year_month
    FROM on_time
    WINDOW by_arrival AS (PARTITION BY period_start, primary_description, district ORDER BY delivery_start, seq)
)
SELECT DISTINCT
    delivery_start, period_start AS window_start, primary_description, district,
    concat_ws('_', year_month, primary_description, district) AS id,
    year_month,
    count(*) OVER so_far AS total_crimes,
    count(*) FILTER (arrest) OVER so_far AS arrest_count,
    count(*) FILTER (domestic) OVER so_far AS domestic_count,
    count(*) FILTER (is_index) OVER so_far AS fbi_index_count
FROM labelled
WINDOW so_far AS (PARTITION BY period_start, primary_description, district ORDER BY delivery_start)

-- The archive's counts per 30-day window, category and district.
SELECT
    period_start AS window_start,
    primary_description,
    district,
    arg_min(event_month, seq) AS year_month,
    count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (is_index) AS fbi_index_count
FROM counted_incidents
GROUP BY ALL

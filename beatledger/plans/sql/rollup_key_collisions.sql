SELECT
    year_month, primary_description, district,
    count(*) AS window_count,
    max(window_start) AS kept_window_start,
    arg_max(total_crimes, window_start) AS kept_crimes,
    sum(total_crimes)::BIGINT - kept_crimes AS hidden_crimes
FROM archive_rollups
GROUP BY year_month, primary_description, district
HAVING count(*) > 1

WITH months AS (
    SELECT date_trunc('month', event_time) AS month, primary_description, district, count(*) AS crimes
    FROM counted_incidents
    GROUP BY ALL
)
SELECT
    strftime(month, '%Y-%m') AS year_month, primary_description, district,
    coalesce(this_year.crimes, 0) AS total_crimes,
    coalesce(last_year.crimes, 0) AS previous_crimes,
    (total_crimes - previous_crimes) / nullif(previous_crimes, 0) * 100 AS change_percentage
FROM months this_year
FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 YEAR AS month) FROM months) last_year
    USING (month, primary_description, district)
WHERE month BETWEEN (SELECT min(month) + INTERVAL 1 YEAR FROM months) AND (SELECT max(month) FROM months)

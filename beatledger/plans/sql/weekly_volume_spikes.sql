SELECT
    week.window_start, week.district, week.total_crimes,
    sum(past.total_crimes) / 12 AS baseline,
    (week.total_crimes - baseline) / sqrt(baseline) AS score
FROM archive_shares week
JOIN archive_shares past ON past.district = week.district
    AND past.window_start >= week.window_start - INTERVAL 84 DAY AND past.window_start < week.window_start
WHERE week.window_start >= (SELECT min(window_start) FROM archive_shares) + INTERVAL 84 DAY
GROUP BY 1, 2, 3
HAVING score > 3

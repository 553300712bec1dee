SELECT
    week.window_start, week.district, week.total_crimes, week.fbi_index_crimes,
    sum(past.fbi_index_crimes) / sum(past.total_crimes) AS baseline_share,
    (week.fbi_index_crimes - week.total_crimes * baseline_share)
        / sqrt(week.total_crimes * baseline_share * (1 - baseline_share)) AS z_score
FROM archive_shares week
JOIN archive_shares past ON past.district = week.district
    AND past.window_start >= week.window_start - INTERVAL 84 DAY AND past.window_start < week.window_start
GROUP BY 1, 2, 3, 4
HAVING baseline_share NOT IN (0, 1) AND round(z_score, 6) > 3

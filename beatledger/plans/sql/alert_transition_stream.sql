SELECT
    district, window_start,
    CASE WHEN fbi_percentage > 60 THEN 'raised' ELSE 'cleared' END AS transition,
    total_crimes, fbi_percentage
FROM closed_shares
QUALIFY transition <> lag(transition, 1, 'cleared') OVER (PARTITION BY district ORDER BY window_start)

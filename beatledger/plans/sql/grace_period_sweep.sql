WITH arrivals AS (
    SELECT district, week_start, is_index, max(event_time) OVER (PARTITION BY district ORDER BY seq) AS stream_time
    FROM counted_incidents
),
judged AS (
    SELECT *, stream_time >= week_start + to_days(7 + grace_days) AS is_late
    FROM (SELECT *, unnest([0, 1, 3, 7, 30]) AS grace_days FROM arrivals)
),
windows AS (
    SELECT
        grace_days,
        count(*) FILTER (is_late) AS dropped,
        count(*) FILTER (is_index) / count(*) * 100 > 60 AS alerts_with_all,
        count(*) FILTER (is_index AND NOT is_late) / greatest(count(*) - dropped, 1) * 100 > 60 AS alerts_with_rest
    FROM judged
    GROUP BY grace_days, district, week_start
)
SELECT
    grace_days,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_crimes,
    count(*) FILTER (dropped > 0) AS affected_windows,
    count(*) FILTER (alerts_with_all AND NOT alerts_with_rest) AS missed_alerts,
    count(*) FILTER (alerts_with_rest AND NOT alerts_with_all) AS false_alerts
FROM unnest([0, 1, 3, 7, 30]) periods(grace_days)
LEFT JOIN windows USING (grace_days)
GROUP BY ALL

WITH windows AS (
    SELECT window_days, district, count(*) AS crimes, count(*) FILTER (is_index) / count(*) * 100 AS share
    FROM (SELECT district, event_time, is_index, unnest([1, 7, 14, 30]) AS window_days FROM counted_incidents)
    GROUP BY window_days, district, floor(epoch(event_time) / 86400 / window_days)
)
SELECT
    window_days, threshold,
    count(district) AS window_count,
    count(*) FILTER (share > threshold) AS alert_count,
    count(DISTINCT district) FILTER (share > threshold) AS alerted_districts,
    coalesce(sum(crimes) FILTER (share > threshold), 0)::BIGINT AS alerted_crimes
FROM (SELECT window_days, unnest([50, 55, 60, 70, 80]) AS threshold FROM unnest([1, 7, 14, 30]) lengths(window_days))
LEFT JOIN windows USING (window_days)
GROUP BY ALL

SELECT
    seq, district, event_time,
    max(event_time) OVER (PARTITION BY district ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
        AS stream_time,
    week_start + INTERVAL 8 DAY <= stream_time AS late_for_alert,
    period_start + INTERVAL 31 DAY <= stream_time AS late_for_rollup
FROM counted_incidents
QUALIFY late_for_alert OR late_for_rollup

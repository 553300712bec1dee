WITH cells AS (
    SELECT
        date_trunc('month', event_time) AS month, floor(latitude * 200) AS cell_y, floor(longitude * 200) AS cell_x,
        count(*) AS crimes
    FROM timed_records
    WHERE is_located AND event_time IS NOT NULL
    GROUP BY ALL
),
predicted AS (
    SELECT cells.month + INTERVAL 1 MONTH AS month, cell_y, cell_x, true AS is_hot
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY cells.month ORDER BY crimes DESC, cell_y, cell_x)
        <= ceil(count(*) OVER (PARTITION BY cells.month) / 20)
)
SELECT
    strftime(month, '%Y-%m') AS year_month, hot_cells,
    sum(crimes)::BIGINT AS total_crimes,
    coalesce(sum(crimes) FILTER (is_hot), 0)::BIGINT AS hits,
    hits / total_crimes AS hit_rate
FROM cells
JOIN (SELECT month, count(*) AS hot_cells FROM predicted GROUP BY month) USING (month)
LEFT JOIN predicted USING (month, cell_y, cell_x)
GROUP BY month, hot_cells

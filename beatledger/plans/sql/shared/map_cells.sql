-- The non-empty map cells.
SELECT
    floor(latitude * 200)::INTEGER AS cell_y,
    floor(longitude * 200)::INTEGER AS cell_x,
    count(*) AS total_crimes,
    count(*) FILTER (is_index) AS index_crimes
FROM enriched_records
WHERE is_located
GROUP BY ALL

SELECT *, sum(fbi_index_crimes) OVER city / sum(total_crimes) OVER city * 100 AS city_percentage
FROM archive_shares
WINDOW city AS (PARTITION BY window_start)

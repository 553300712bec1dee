WITH neighbourhoods AS (
    SELECT cell.*, count(*) AS w, sum(near.total_crimes)::BIGINT AS nearby_crimes
    FROM map_cells cell
    JOIN map_cells near
        ON near.cell_y BETWEEN cell.cell_y - 1 AND cell.cell_y + 1 AND abs(near.cell_x - cell.cell_x) <= 1
    GROUP BY ALL
)
SELECT
    cell_y, cell_x, total_crimes, index_crimes, nearby_crimes,
    CASE WHEN s > 0 AND w < n THEN (nearby_crimes - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM (
    SELECT *, count(*) OVER () AS n, avg(total_crimes) OVER () AS m, stddev_pop(total_crimes) OVER () AS s
    FROM neighbourhoods
)

WITH RECURSIVE busy AS (
    SELECT cell_y, cell_x, total_crimes, [cell_y, cell_x] AS cell
    FROM map_cells
    QUALIFY total_crimes * count(*) OVER () >= 2 * sum(total_crimes) OVER ()
),
touching AS (
    SELECT a.cell AS cell, b.cell AS neighbour
    FROM busy a
    JOIN busy b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reached(cell, origin) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell)
)
SELECT
    cell_y, cell_x, total_crimes, region[1] AS region_y, region[2] AS region_x,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(total_crimes) OVER (PARTITION BY region))::BIGINT AS region_crimes
FROM busy
JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)

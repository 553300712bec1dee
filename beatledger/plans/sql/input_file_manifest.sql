WITH files AS (
    SELECT
        file_name, selected, count(*) - 1 AS data_lines, any_value(cells) FILTER (is_header) AS header,
        ['ID', 'Date', 'IUCR', 'Arrest', 'Domestic', 'District', 'ComArea', 'Latitude', 'Longitude'] AS standard
    FROM line_cells
    GROUP BY file_name, selected
)
SELECT
    file_name,
    selected,
    CASE WHEN selected THEN row_number() OVER (PARTITION BY selected ORDER BY file_name) END AS read_order,
    data_lines,
    CASE
        WHEN header = standard THEN 'standard'
        WHEN list_sort(header) = list_sort(standard) THEN 'reordered'
        ELSE 'other'
    END AS layout
FROM files

-- One row per edition and normalised code.
SELECT
    edition,
    CASE WHEN regexp_full_match(cells[1], '[0-9]+') THEN printf('%04d', cells[1]::BIGINT) ELSE cells[1] END AS iucr,
    cells[2] AS primary_description,
    cells[3] AS secondary_description,
    cells[4] AS index_code,
    cells[4] = 'I' AS is_index
FROM (
    SELECT edition, line_no, [regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR cell IN cells] AS cells
    FROM code_cells
    WHERE list_count(cells[1:4]) = 4 AND cells[4] <> ''
)
QUALIFY row_number() OVER (PARTITION BY edition, iucr ORDER BY line_no DESC) = 1

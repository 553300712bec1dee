-- Every line of the export folder, split into unquoted cells; null for an unclosed quote.
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    starts_with(file_name, 'part-') AND NOT contains(lower(file_name), 'iucr') AS selected,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS cells
FROM incident_lines

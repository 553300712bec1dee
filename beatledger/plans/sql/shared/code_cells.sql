-- The cells of each edition of the code list: the archive's, the revised file, and that file split at every comma.
SELECT 'archive' AS edition, line_no, [iucr, primary_description, secondary_description, index_code] AS cells
FROM offence_codes
UNION ALL
SELECT 'revised', line_no, [
    CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
]
FROM code_lines
WHERE line_no > (SELECT min(line_no) FROM code_lines)
    AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
UNION ALL
SELECT 'comma_split', line_no, string_split(line_text, ',')
FROM code_lines
WHERE line_no > (SELECT min(line_no) FROM code_lines)

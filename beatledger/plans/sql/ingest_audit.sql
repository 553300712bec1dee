SELECT
    coalesce(file_name, 'TOTAL') AS file_name,
    count(*) FILTER (verdict = 'ok') AS sent,
    count(*) FILTER (verdict <> 'ok') AS skipped,
    (sent / nullif(sent + skipped, 0) * 100)::VARCHAR::DECIMAL(5, 2) AS success_rate
FROM (SELECT DISTINCT file_name FROM line_cells WHERE selected) files
LEFT JOIN judged_lines USING (file_name)
GROUP BY ROLLUP (files.file_name)

SELECT
    week_start AS window_start, district,
    count(*) AS total_crimes,
    count(*) FILTER (i.is_index) AS old_index_crimes,
    count(*) FILTER (c.is_index) AS new_index_crimes,
    CASE WHEN new_index_crimes > old_index_crimes THEN 'appears' ELSE 'vanishes' END AS change_kind
FROM counted_incidents i
LEFT JOIN cleaned_codes c ON c.edition = 'revised' AND c.iucr = i.iucr
GROUP BY week_start, district
HAVING (old_index_crimes / total_crimes * 100 > 60) <> (new_index_crimes / total_crimes * 100 > 60)

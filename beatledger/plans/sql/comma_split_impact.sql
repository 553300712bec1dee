SELECT
    week_start AS window_start, district,
    count(*) AS total_crimes,
    count(*) FILTER (quoted.is_index) AS index_crimes,
    count(*) FILTER (legacy.is_index) AS legacy_index_crimes,
    index_crimes / total_crimes * 100 > 60 AS is_alert,
    legacy_index_crimes / total_crimes * 100 > 60 AS legacy_is_alert
FROM counted_incidents i
LEFT JOIN cleaned_codes quoted ON quoted.edition = 'revised' AND quoted.iucr = i.iucr
LEFT JOIN cleaned_codes legacy ON legacy.edition = 'comma_split' AND legacy.iucr = i.iucr
GROUP BY week_start, district
HAVING index_crimes <> legacy_index_crimes

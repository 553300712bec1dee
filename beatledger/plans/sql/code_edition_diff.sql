SELECT
    iucr,
    CASE
        WHEN earlier.is_index IS NULL THEN 'added'
        WHEN later.is_index IS NULL THEN 'dropped'
        WHEN earlier.primary_description <> later.primary_description OR earlier.is_index <> later.is_index
            THEN 'changed'
    END AS change_kind,
    earlier.primary_description AS old_category,
    later.primary_description AS new_category,
    earlier.is_index AS old_is_index,
    later.is_index AS new_is_index,
    coalesce(uses, 0) AS incident_count
FROM (SELECT * FROM cleaned_codes WHERE edition = 'archive') earlier
FULL JOIN (SELECT * FROM cleaned_codes WHERE edition = 'revised') later USING (iucr)
LEFT JOIN (SELECT iucr, count(*) AS uses FROM incidents GROUP BY iucr) USING (iucr)
WHERE change_kind IS NOT NULL

WITH spellings AS (
    SELECT
        district,
        count(*) AS record_count,
        translate(
            regexp_replace(district, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS plain
    FROM incidents
    WHERE district IS NOT NULL
    GROUP BY district
)
SELECT
    district,
    CASE WHEN regexp_full_match(plain, '\d+(\.0+)?') THEN split_part(plain, '.', 1)::HUGEINT::VARCHAR ELSE plain END
        AS canonical,
    record_count,
    record_count / sum(record_count) OVER (PARTITION BY canonical) AS share,
    first_value(district) OVER (PARTITION BY canonical ORDER BY record_count DESC, district) AS main_spelling
FROM spellings
QUALIFY count(*) OVER (PARTITION BY canonical) > 1

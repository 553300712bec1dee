SELECT
    com_area, primary_description,
    count(*) AS total_crimes,
    count(*) / sum(count(*)) OVER (PARTITION BY com_area) AS area_share,
    sum(count(*)) OVER (PARTITION BY primary_description) / sum(count(*)) OVER () AS city_share,
    area_share / city_share AS location_quotient
FROM enriched_records
WHERE regexp_matches(com_area, '[^\x00-\x20]')
GROUP BY com_area, primary_description

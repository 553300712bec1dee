SELECT
    id,
    payload ->> 'year_month' AS year_month,
    payload ->> 'primary_description' AS primary_description,
    payload ->> 'district' AS district,
    (payload ->> 'total_crimes')::INTEGER AS total_crimes,
    (payload ->> 'arrest_count')::INTEGER AS arrest_count,
    (payload ->> 'domestic_count')::INTEGER AS domestic_count,
    (payload ->> 'fbi_index_count')::INTEGER AS fbi_index_count,
    first_seen AS created_at
FROM serving_rows
WHERE topic = 'rollup'

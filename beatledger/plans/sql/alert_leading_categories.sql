WITH usual AS (
    SELECT
        district, primary_description,
        count(*) FILTER (is_index) / sum(count(*)) OVER (PARTITION BY district) * 100 AS usual_percentage
    FROM counted_incidents
    GROUP BY district, primary_description
),
categories AS (
    SELECT week_start AS window_start, district, primary_description, count(*) AS index_crimes
    FROM counted_incidents
    WHERE is_index
    GROUP BY ALL
)
SELECT
    window_start, district,
    (row_number() OVER (PARTITION BY window_start, district ORDER BY index_crimes DESC, primary_description))::INTEGER
        AS place,
    primary_description, index_crimes,
    index_crimes / total_crimes * 100 AS window_percentage,
    usual_percentage
FROM archive_shares
JOIN categories USING (window_start, district)
JOIN usual USING (district, primary_description)
WHERE fbi_percentage > 60
QUALIFY place <= 3

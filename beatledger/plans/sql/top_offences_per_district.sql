WITH offences AS (
    SELECT
        district, year(event_time)::INTEGER AS event_year, iucr, primary_description, secondary_description,
        count(*) AS total_crimes,
        count(*) / sum(count(*)) OVER (PARTITION BY district, event_year) AS share,
        count(*) FILTER (arrest) / count(*) AS arrest_rate
    FROM counted_incidents
    GROUP BY district, event_year, iucr, primary_description, secondary_description
)
SELECT
    district, event_year,
    (row_number() OVER (PARTITION BY district, event_year ORDER BY total_crimes DESC, iucr))::INTEGER AS place,
    iucr, primary_description, secondary_description, total_crimes, share, arrest_rate
FROM offences
WHERE secondary_description IS NOT NULL
QUALIFY place <= 5

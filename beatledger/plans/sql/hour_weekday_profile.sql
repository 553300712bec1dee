SELECT
    primary_description,
    isodow(event_time)::INTEGER AS week_day,
    hour(event_time)::INTEGER AS hour_of_day,
    count(*) AS total_crimes,
    count(*) / sum(count(*)) OVER (PARTITION BY primary_description) AS share,
    count(*) FILTER (arrest) / count(*) AS arrest_rate,
    count(*) FILTER (domestic) / count(*) AS domestic_rate
FROM counted_incidents
GROUP BY primary_description, week_day, hour_of_day

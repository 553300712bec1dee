WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS baskets, count(DISTINCT basket) OVER () AS all_baskets
    FROM (
        SELECT DISTINCT (latitude, longitude, week_start) AS basket, primary_description AS category
        FROM mapped_incidents
    )
)
SELECT
    a.category AS category_a, b.category AS category_b,
    count(*) AS basket_count,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM items a
JOIN items b ON a.basket = b.basket AND a.category < b.category
GROUP BY a.category, b.category, a.baskets, b.baskets, a.all_baskets

WITH cells AS (
    SELECT country, trim(regexp_replace(lower(food_category), '[^a-z0-9]+', '_', 'g'), '_') AS food,
           min(consumption) AS amount
    FROM food_consumption
    WHERE isfinite(consumption)
    GROUP BY ALL
    HAVING count(DISTINCT consumption) = 1
)
SELECT country, if(continent = 'Asia', 'Asia', 'Other') AS asia,
       min(amount) FILTER (food = 'game_fowl') AS game_fowl,
       min(amount) FILTER (food = 'shellfish') AS shellfish,
       min(amount) FILTER (food = 'curd_incl_whey') AS curd_incl_whey,
       min(amount) FILTER (food = 'millet') AS millet,
       min(amount) FILTER (food = 'noodles_dry') AS noodles_dry,
       min(amount) FILTER (food = 'root_crops') AS root_crops,
       min(amount) FILTER (food = 'seaweed') AS seaweed,
       min(amount) FILTER (food = 'lentils_peas') AS lentils_peas,
       min(amount) FILTER (food = 'orchard_fruit') AS orchard_fruit,
       min(amount) FILTER (food = 'seed_oils') AS seed_oils,
       min(amount) FILTER (food = 'rye_and_rye_bread') AS rye_and_rye_bread
FROM country_continents LEFT JOIN cells USING (country)
GROUP BY ALL

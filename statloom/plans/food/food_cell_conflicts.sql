SELECT country, trim(regexp_replace(lower(food_category), '[^a-z0-9]+', '_', 'g'), '_') AS food,
       count(*) AS n_records, min(consumption) AS lowest, max(consumption) AS highest
FROM food_consumption
WHERE country IS NOT NULL AND isfinite(consumption)
  AND food IN ('game_fowl', 'shellfish', 'curd_incl_whey', 'millet', 'noodles_dry', 'root_crops',
               'seaweed', 'lentils_peas', 'orchard_fruit', 'seed_oils', 'rye_and_rye_bread')
GROUP BY ALL
HAVING count(DISTINCT consumption) > 1

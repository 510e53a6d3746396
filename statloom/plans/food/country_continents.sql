WITH areas AS (SELECT DISTINCT country FROM food_consumption WHERE country IS NOT NULL),
patterns AS (SELECT DISTINCT entry, mapped_to FROM lookups WHERE list_name = 'country_pattern')
SELECT country, count(entry)::INT AS n_matches, if(n_matches = 1, min(mapped_to), NULL) AS continent
FROM areas LEFT JOIN patterns ON try(regexp_matches(country, entry, 'i'))
GROUP BY country

-- Brute force over all pairs, which only suits small tables.
WITH points AS (
    SELECT diversity_id, school_id, diversity, list(scaled ORDER BY feature) AS x
    FROM college_recipe_features
    GROUP BY ALL
),
nearest AS (
    SELECT a.diversity_id, a.school_id, a.diversity AS truth, len(a.x) AS d,
           min_by(b.diversity, (round(list_distance(a.x, b.x), 9), b.diversity_id, b.school_id), 5)
               AS votes
    FROM points a, points b
    WHERE (a.diversity_id, a.school_id) <> (b.diversity_id, b.school_id)
    GROUP BY ALL
)
SELECT diversity_id, school_id, truth,
       sum((votes[i] = 'high')::INT * (1 + d / 2 - d / (2 * 5 ** (2 / d))
           * (i ** (1 + 2 / d) - (i - 1) ** (1 + 2 / d))) / 5) AS pred_high,
       if(pred_high >= 0.5, 'high', 'low') AS pred_class
FROM nearest, range(1, 6) places(i)
WHERE len(votes) = 5
GROUP BY diversity_id, school_id, truth

WITH counts AS (
    SELECT column_name, level, count(*) AS trees,
           sum(count(*)) OVER (PARTITION BY column_name) AS total
    FROM street_trees_clean UNPIVOT (level FOR column_name IN (species, caretaker, site_info))
    GROUP BY column_name, level
)
SELECT column_name, if(100 * trees >= total, level, 'other') AS category,
       sum(trees)::BIGINT AS n, count(*) AS n_levels
FROM counts
GROUP BY ALL

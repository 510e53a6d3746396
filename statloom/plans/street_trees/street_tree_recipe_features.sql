WITH cells AS (
    SELECT tree_id, name, raw_level, (year(planted_on) < 2010)::INT AS older
    FROM street_trees_clean UNPIVOT (raw_level FOR name IN (species, caretaker, site_info))
),
pooled AS (
    SELECT *, if(sum(older) OVER (PARTITION BY name, raw_level) * if(name = 'site_info', 200, 100)
                     >= greatest(sum(older) OVER (PARTITION BY name), 1),
                 raw_level, 'other') AS level
    FROM cells
),
coded AS (
    SELECT DISTINCT name, level, name || '=' || level AS indicator
    FROM pooled
    WHERE older = 1
    QUALIFY level > min(level) OVER (PARTITION BY name)
),
listed AS (
    SELECT tree_id, list(indicator ORDER BY indicator) AS names
    FROM pooled JOIN coded USING (name, level)
    GROUP BY tree_id
)
SELECT tree_id, legal_status, coalesce(names, []) AS indicators,
       year(planted_on)::INT AS planted_year, dbh, plot_size, latitude, longitude,
       (SELECT count(*) + 5 FROM coded)::INT AS n_features
FROM street_trees_clean LEFT JOIN listed USING (tree_id)

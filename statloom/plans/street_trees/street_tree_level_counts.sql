SELECT column_name, category, count(*) AS n,
       row_number() OVER (PARTITION BY column_name
                          ORDER BY count(*) DESC, category NULLS LAST) AS place
FROM street_trees
UNPIVOT INCLUDE NULLS (category FOR column_name IN (legal_status, species, site_info, caretaker))
GROUP BY column_name, category

WITH offsets AS (
    SELECT legal_status, longitude - min(longitude) OVER () AS x,
           latitude - min(latitude) OVER () AS y
    FROM street_trees_clean
)
SELECT legal_status, if(width = 0, 1, least(floor(100 * x / width) + 1, 100))::INT AS cell_x,
       if(height = 0, 1, least(floor(100 * y / height) + 1, 100))::INT AS cell_y, count(*) AS n
FROM (SELECT *, max(x) OVER () AS width, max(y) OVER () AS height FROM offsets)
GROUP BY ALL

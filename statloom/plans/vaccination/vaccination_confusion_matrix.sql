WITH classes AS (SELECT unnest(['Above', 'Below']) AS name)
SELECT school_type, a.name AS truth, b.name AS pred_class,
       count(*) FILTER (s.truth = a.name AND s.pred_class = b.name) AS n
FROM school_predictions s, classes a, classes b
GROUP BY ALL

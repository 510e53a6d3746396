SELECT school_type, if(mmr > 95, 'Above', 'Below') AS truth,
       avg((mmr > 95)::INT) OVER (PARTITION BY state) AS p,
       if(p >= 0.5, 'Above', 'Below') AS pred_class
FROM schools
WHERE state IS NOT NULL AND isfinite(mmr) AND mmr > 0

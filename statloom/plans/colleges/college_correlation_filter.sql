WITH pairs AS (
    SELECT a.column_name, a.place, b.place AS partner,
           coalesce(abs(nullif(corr(a.x, b.x), 'nan')), 0) AS r
    FROM college_numbers a JOIN college_numbers b USING (diversity_id, school_id)
    WHERE a.place <> b.place
    GROUP BY ALL
),
means AS (SELECT place, avg(r) AS mean FROM pairs GROUP BY place)
SELECT column_name, avg(r) AS mean_abs_corr, max(r) AS max_abs_corr,
       bool_or(r > 0.9 AND if(abs(own.mean - other.mean) <= 1e-9,
                              own.place > other.place, own.mean > other.mean)) AS dropped
FROM pairs JOIN means own ON own.place = pairs.place JOIN means other ON other.place = partner
GROUP BY column_name

SELECT *, if(isfinite(enrollment) AND isfinite(total_enrollment),
             enrollment / nullif(total_enrollment, 0), NULL) AS share
FROM school_diversity
WHERE category = 'Total Minority'

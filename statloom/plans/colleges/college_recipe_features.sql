WITH texts AS (
    SELECT * FROM complete_colleges
    UNPIVOT (own_level FOR name IN (school_type, degree_length, region))
),
levels AS (
    SELECT DISTINCT name, own_level AS level
    FROM texts
    QUALIFY own_level > min(own_level) OVER (PARTITION BY name)
),
features AS (
    SELECT diversity_id, school_id, diversity, column_name AS feature, x
    FROM college_numbers JOIN college_correlation_filter USING (column_name)
    WHERE NOT dropped
    UNION ALL
    SELECT diversity_id, school_id, diversity, name || '=' || level, (own_level = level)::DOUBLE
    FROM texts JOIN levels USING (name)
),
scales AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS sd
    FROM features
    GROUP BY feature
    HAVING count(DISTINCT x) > 1
)
SELECT diversity_id, school_id, feature, diversity, (x - mean) / sd AS scaled
FROM features JOIN scales USING (feature)

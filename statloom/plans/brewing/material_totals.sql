SELECT *, row_number() OVER (ORDER BY total_pounds DESC, material NULLS LAST)::INT AS place
FROM (
    SELECT material, count(*) AS n_records,
           sum(if(isfinite(month_current), month_current, 0)) AS total_pounds
    FROM brewing_materials
    GROUP BY material
)

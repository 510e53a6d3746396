WITH cells AS (
    SELECT brewery_id, try(make_date(report_year, report_month, 1)) AS month_start, material,
           list(DISTINCT month_current) FILTER (isfinite(month_current)) AS amounts
    FROM brewing_materials
    WHERE material IN ('Malt and malt products', 'Sugar and syrups', 'Hops (dry)')
      AND report_year BETWEEN 1 AND 2015
      AND NOT (report_year >= 2014 AND coalesce(report_month, 12) = 12)
    GROUP BY ALL
)
SELECT brewery_id, month_start,
       min(amount) FILTER (material = 'Malt and malt products') AS malt_and_malt_products,
       min(amount) FILTER (material = 'Sugar and syrups') AS sugar_and_syrups,
       min(amount) FILTER (material = 'Hops (dry)') AS hops_dry
FROM (SELECT *, if(len(amounts) = 1, amounts[1], NULL) AS amount FROM cells)
GROUP BY ALL

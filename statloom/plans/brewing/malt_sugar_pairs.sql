SELECT brewery_id, month_start, malt_and_malt_products AS x, sugar_and_syrups AS y
FROM brewing_monthly_table
WHERE x IS NOT NULL AND y IS NOT NULL

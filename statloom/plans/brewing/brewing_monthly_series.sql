SELECT month_start, material, count(*) AS n_breweries, sum(amount) AS pounds
FROM brewing_monthly_table
UNPIVOT (amount FOR material IN (malt_and_malt_products, sugar_and_syrups, hops_dry))
WHERE month_start IS NOT NULL
GROUP BY ALL

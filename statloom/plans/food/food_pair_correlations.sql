WITH cells AS (
    SELECT country, unnest(['all', asia]) AS subset, food, amount
    FROM food_wide_table
    UNPIVOT INCLUDE NULLS (amount FOR food IN (COLUMNS(* EXCLUDE (country, asia))))
)
SELECT subset, a.food AS food_a, b.food AS food_b, count(a.amount + b.amount) AS n,
       nullif(corr(a.amount, b.amount), 'nan') AS correlation
FROM cells a JOIN cells b USING (country, subset)
WHERE a.food < b.food
GROUP BY ALL

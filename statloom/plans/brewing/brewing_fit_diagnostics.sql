WITH fit AS (
    SELECT brewery_id, month_start,
           x * sum(x * y) OVER () / nullif(sum(x * x) OVER (), 0) AS fitted,
           y - fitted AS residual, x * x / nullif(sum(x * x) OVER (), 0) AS leverage
    FROM malt_sugar_pairs
)
SELECT *, residual ** 2 * leverage * nullif(count(*) OVER () - 1, 0)
          / nullif(sum(residual ** 2) OVER () * (1 - leverage) ** 2, 0) AS cooks_distance
FROM fit

WITH sloped AS (
    SELECT *, sum(x * y) OVER brewery / nullif(sum(x * x) OVER brewery, 0) AS estimate
    FROM malt_sugar_pairs
    WINDOW brewery AS (PARTITION BY brewery_id)
),
sums AS (
    SELECT brewery_id, estimate, count(*) AS n, sum(x * x) AS xx, sum(y * y) AS yy,
           sum((y - estimate * x) ** 2) AS rss
    FROM sloped
    GROUP BY ALL
)
SELECT brewery_id, n, estimate,
       sqrt(if(rss < 1e-12 * yy, 0, rss) / nullif((n - 1) * xx, 0)) AS std_error,
       estimate / nullif(std_error, 0) AS statistic
FROM sums

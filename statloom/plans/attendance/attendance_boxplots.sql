WITH points AS (
    SELECT team_name, playoffs, weekly_attendance AS x
    FROM attendance_with_standings
    WHERE isfinite(weekly_attendance)
),
boxed AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, median(x) OVER box AS median,
           quantile_cont(x, 0.75) OVER box AS q3
    FROM points
    WINDOW box AS (PARTITION BY team_name, playoffs)
)
SELECT team_name, playoffs, count(*) AS n, q1, median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM boxed)
GROUP BY ALL

WITH ranked AS (
    SELECT hotel, arrival_date_year, children = 'children' AS event,
           (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank
    FROM hotel_stays
    WHERE isfinite(adr)
    WINDOW up_to AS (PARTITION BY hotel, arrival_date_year ORDER BY adr)
)
SELECT hotel, arrival_date_year, count(*) FILTER (event) AS n_events,
       count(*) FILTER (NOT event) AS n_non_events,
       (avg(mid_rank) FILTER (event) - (n_events + 1) / 2) / nullif(n_non_events, 0) AS roc_auc
FROM ranked
GROUP BY hotel, arrival_date_year

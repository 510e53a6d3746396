WITH scores AS (
    SELECT hotel, adr AS threshold, count(*) FILTER (children = 'children') AS events,
           count(*) FILTER (children = 'none') AS non_events
    FROM hotel_stays
    WHERE isfinite(adr)
    GROUP BY ALL
),
thresholds AS (
    SELECT * FROM scores
    UNION ALL
    SELECT DISTINCT hotel, unnest(['-inf', 'inf']::DOUBLE[]), 0, 0 FROM scores
)
SELECT hotel, threshold,
       sum(events) OVER (h ORDER BY threshold DESC) / nullif(sum(events) OVER h, 0) AS sensitivity,
       (sum(non_events) OVER (h ORDER BY threshold) - non_events)
           / nullif(sum(non_events) OVER h, 0) AS specificity
FROM thresholds
WINDOW h AS (PARTITION BY hotel)

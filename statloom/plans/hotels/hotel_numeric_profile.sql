WITH numbers AS (
    SELECT * EXCLUDE (booking_id, hotel, arrival_date_month, meal, reservation_status)
             REPLACE (reservation_status_date - DATE '1970-01-01' AS reservation_status_date)
    FROM hotel_bookings
    WHERE is_canceled = 0
),
cells AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(x) AS n_missing, count(x) / count(*) AS complete_rate,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS p0, quantile_cont(x, 0.25) AS p25,
       median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS p100
FROM cells
GROUP BY column_name

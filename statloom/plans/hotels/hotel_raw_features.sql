WITH texts AS (
    SELECT * FROM hotel_stays
    UNPIVOT INCLUDE NULLS (own_level FOR name IN (hotel, arrival_date_month, meal, parking))
),
levels AS (
    SELECT DISTINCT name, own_level AS level
    FROM texts
    QUALIFY own_level > min(own_level) OVER (PARTITION BY name)
)
SELECT booking_id, arrival_date_year, children, name || '=' || level AS feature,
       (own_level = level)::DOUBLE AS x
FROM texts JOIN levels USING (name)
UNION ALL
SELECT booking_id, arrival_date_year, children, feature, if(isfinite(x), x, NULL)
FROM hotel_stays
UNPIVOT INCLUDE NULLS (x FOR feature IN (
    adr, adults, total_of_special_requests, stays_in_week_nights, stays_in_weekend_nights
))

WITH months AS (
    SELECT m::INT AS month_no, monthname(make_date(2000, m, 1)) AS arrival_month
    FROM range(1, 13) t(m)
)
SELECT hotel, children, arrival_month, month_no, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY hotel, children) AS proportion
FROM hotel_stays LEFT JOIN months ON arrival_date_month = arrival_month
GROUP BY hotel, children, arrival_month, month_no

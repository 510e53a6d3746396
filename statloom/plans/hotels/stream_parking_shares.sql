SELECT hotel, children, parking, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY hotel, children) AS proportion
FROM hotel_stays
GROUP BY hotel, children, parking

SELECT feature, count(earlier) AS n, avg(earlier) AS mean, stddev_samp(earlier) AS sd,
       count(DISTINCT earlier) > 1 AS kept
FROM (SELECT feature, if(arrival_date_year < 2019, x, NULL) AS earlier FROM hotel_raw_features)
GROUP BY feature

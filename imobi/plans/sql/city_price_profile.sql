-- Per-city price profile.
SELECT city, count(*) AS listings, avg(price) AS mean_price, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE area_m2 > 100 AND price > 1000000) AS large_expensive
FROM listings
GROUP BY city

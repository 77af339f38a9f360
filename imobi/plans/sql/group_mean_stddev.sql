-- Mean price and deviation per city.
SELECT city, avg(price) AS mean, stddev_samp(price) AS stddev FROM listings GROUP BY city

-- Mean price and sample deviation per city.
SELECT city, avg(price) AS mean_price, stddev_samp(price) AS stddev_price
FROM listings
GROUP BY city

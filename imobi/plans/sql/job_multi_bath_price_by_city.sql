-- Mean price and deviation per city of listings with 3+ bathrooms.
SELECT city, avg(price) AS mean_price, stddev_samp(price) AS stddev_price
FROM listings
WHERE bathrooms >= 3
GROUP BY city

-- Mean price and deviation per zone and city.
SELECT CASE WHEN distance_km < 5 THEN 'near' WHEN distance_km > 5 THEN 'far' END AS zone, city, avg(price) AS mean_price, stddev_samp(price) AS stddev_price
FROM listings
WHERE distance_km < 5 OR distance_km > 5
GROUP BY 1, 2

-- Near and far series of mean price per city.
SELECT CASE WHEN distance_km < 5 THEN 'near' WHEN distance_km > 5 THEN 'far' END AS series, city AS category, avg(price) AS value, stddev_samp(price) AS error
FROM listings
WHERE distance_km < 5 OR distance_km > 5
GROUP BY 1, 2

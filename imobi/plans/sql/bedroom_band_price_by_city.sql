-- Rounded price statistics per city and bedroom band.
SELECT city, CASE WHEN bedrooms <= 2 THEN '1-2' WHEN bedrooms <= 4 THEN '3-4' ELSE '4+' END AS bedroom_band,
       CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price,
       CAST(round_even(CAST(min(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS min_price,
       CAST(round_even(CAST(max(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS max_price,
       CAST(round_even(CAST(stddev_samp(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS stddev_price
FROM listings
GROUP BY 1, 2

-- Rounded mean price per city-and-district location.
SELECT concat_ws(', ', city, district) AS location, CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price
FROM listings
GROUP BY 1

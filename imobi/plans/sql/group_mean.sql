-- Rounded mean price per city.
SELECT city, CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean FROM listings GROUP BY city

-- Lowest and highest price per city.
SELECT city, CAST(round_even(CAST(min(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS minimum, CAST(round_even(CAST(max(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS maximum FROM listings GROUP BY city

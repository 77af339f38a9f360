-- The five locations with the lowest rounded mean price.
SELECT location, mean_price FROM (
  SELECT concat_ws(', ', city, district) AS location, CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price
  FROM listings GROUP BY 1) t
ORDER BY mean_price ASC NULLS FIRST, location ASC
LIMIT 5

-- Every priced district per city, its rounded mean price and dense rank (1 = priciest).
WITH g AS (
  SELECT city, district, count(*) AS listings,
         CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price
  FROM listings
  WHERE price IS NOT NULL
  GROUP BY city, district
)
SELECT city, district, listings, mean_price,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY mean_price DESC) AS INTEGER) AS price_rank
FROM g

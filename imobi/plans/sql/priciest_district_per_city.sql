-- Per city, the district with the highest rounded mean price.
WITH g AS (
  SELECT city, district, CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price
  FROM listings
  GROUP BY city, district
  HAVING avg(price) IS NOT NULL
),
r AS (
  SELECT city, district, mean_price,
         row_number() OVER (PARTITION BY city ORDER BY mean_price DESC, district ASC NULLS LAST) AS rnk,
         count(*) OVER (PARTITION BY city) AS districts
  FROM g
)
SELECT city, district, mean_price, districts FROM r WHERE rnk = 1

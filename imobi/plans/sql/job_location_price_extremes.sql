-- Five priciest and five cheapest locations by rounded mean price.
WITH loc AS (
  SELECT concat_ws(', ', city, district) AS location, CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price
  FROM listings
  GROUP BY 1
),
priciest AS (
  SELECT 'priciest' AS series, location, mean_price FROM loc
  ORDER BY mean_price DESC NULLS LAST, location ASC LIMIT 5
),
cheapest AS (
  SELECT 'cheapest' AS series, location, mean_price FROM loc
  ORDER BY mean_price ASC NULLS FIRST, location ASC LIMIT 5
)
SELECT * FROM cheapest
UNION ALL
SELECT * FROM priciest

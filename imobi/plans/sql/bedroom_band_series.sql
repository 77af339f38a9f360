-- Minimum, mean and maximum price per bedroom band.
WITH s AS (
  SELECT CASE WHEN bedrooms <= 2 THEN '1-2' WHEN bedrooms <= 4 THEN '3-4' ELSE '4+' END AS band,
         CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price,
         CAST(round_even(CAST(min(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS min_price,
         CAST(round_even(CAST(max(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS max_price,
         CAST(round_even(CAST(stddev_samp(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS stddev_price
  FROM listings
  GROUP BY 1
)
SELECT 'min_price' AS series, band AS category, min_price AS value, CAST(NULL AS DOUBLE) AS error FROM s
UNION ALL
SELECT 'mean_price', band, mean_price, stddev_price FROM s
UNION ALL
SELECT 'max_price', band, max_price, CAST(NULL AS DOUBLE) FROM s

-- Mean absolute deviation of price from the band mean.
WITH b AS (
  SELECT CASE WHEN bedrooms <= 2 THEN '1-2' WHEN bedrooms <= 4 THEN '3-4' ELSE '4+' END AS bedroom_band, price FROM listings
),
m AS (
  SELECT bedroom_band, avg(price) AS mean_price FROM b GROUP BY 1
)
SELECT b.bedroom_band, CAST(round_even(CAST(m.mean_price AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price,
       CAST(round_even(CAST(avg(abs(b.price - m.mean_price)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_abs_deviation
FROM b JOIN m ON b.bedroom_band = m.bedroom_band
GROUP BY b.bedroom_band, m.mean_price

-- Listing rows priced under half the mean price of their city and bedroom band.
WITH b AS (
  SELECT listing_id, city, district, price,
         CASE WHEN bedrooms <= 2 THEN '1-2' WHEN bedrooms <= 4 THEN '3-4' ELSE '4+' END AS bedroom_band
  FROM listings
  WHERE price IS NOT NULL
),
m AS (SELECT city, bedroom_band, avg(price) AS mean FROM b GROUP BY city, bedroom_band)
SELECT b.listing_id, b.city, b.district, b.bedroom_band, b.price,
       CAST(round_even(CAST(m.mean AS DECIMAL(38, 9)), 2) AS DOUBLE) AS group_mean_price,
       CAST(round_even(CAST(b.price / m.mean AS DECIMAL(38, 9)), 4) AS DOUBLE) AS price_ratio
FROM b JOIN m ON b.city IS NOT DISTINCT FROM m.city AND b.bedroom_band = m.bedroom_band
WHERE b.price < 0.5 * m.mean

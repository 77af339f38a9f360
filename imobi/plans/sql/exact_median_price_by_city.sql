WITH middles AS (
  SELECT city, median(price) AS median_price FROM listings WHERE price IS NOT NULL GROUP BY city
)
SELECT m.city, m.median_price, median(abs(l.price - m.median_price)) AS median_deviation
FROM listings l JOIN middles m ON l.city IS NOT DISTINCT FROM m.city
WHERE l.price IS NOT NULL
GROUP BY m.city, m.median_price

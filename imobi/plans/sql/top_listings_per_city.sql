-- The three priciest rows of every city.
SELECT city, CAST(rnk AS INTEGER) AS rank, listing_id, price
FROM (
  SELECT city, listing_id, price,
         row_number() OVER (PARTITION BY city ORDER BY price DESC NULLS LAST, listing_id ASC) AS rnk
  FROM listings
) t
WHERE rnk <= 3

-- The five cheapest listing rows, unpriced rows first.
SELECT listing_id, city, district, price
FROM listings
ORDER BY price ASC NULLS FIRST, listing_id ASC
LIMIT 5

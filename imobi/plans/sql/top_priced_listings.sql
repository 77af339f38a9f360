-- The five priciest listing rows.
SELECT listing_id, city, district, price
FROM listings
ORDER BY price DESC NULLS LAST, listing_id ASC
LIMIT 5

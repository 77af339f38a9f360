-- Listings with at least three bathrooms, most bedrooms first.
SELECT listing_id, city, district, bedrooms, bathrooms, price
FROM listings
WHERE bathrooms >= 3
ORDER BY bedrooms DESC NULLS LAST, listing_id ASC

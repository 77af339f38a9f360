-- Listings priced 500,000 to 800,000 inclusive.
SELECT listing_id, city, district, bedrooms, price
FROM listings
WHERE price BETWEEN 500000 AND 800000

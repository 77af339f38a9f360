-- Listings with area over 100 m2 and price over 1,000,000.
SELECT listing_id, city, district, price
FROM listings
WHERE area_m2 > 100 AND price > 1000000

-- Listings strictly less than 5 km from the center.
SELECT listing_id, city, district, area_m2, price
FROM listings
WHERE distance_km < 5

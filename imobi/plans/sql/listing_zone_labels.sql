-- Listings labelled near or far from the center.
SELECT listing_id, city, district, distance_km, price, CASE WHEN distance_km < 5 THEN 'near' WHEN distance_km > 5 THEN 'far' END AS zone
FROM listings
WHERE distance_km < 5 OR distance_km > 5

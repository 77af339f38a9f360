-- The first 20 rows by listing_id then listed_at.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km,
       price, property_type, listed_at, source, description
FROM listings
ORDER BY listing_id ASC, listed_at ASC
LIMIT 20

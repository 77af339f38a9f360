-- Rows over 100 m2 and 1,000,000.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km, price, property_type, listed_at, source, description FROM listings WHERE area_m2 > 100 AND price > 1000000

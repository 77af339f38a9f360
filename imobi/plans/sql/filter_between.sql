-- Rows priced 500,000 to 800,000 inclusive.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km, price, property_type, listed_at, source, description FROM listings WHERE price BETWEEN 500000 AND 800000

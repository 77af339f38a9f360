-- Rows with at least three bathrooms.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km, price, property_type, listed_at, source, description FROM listings WHERE bathrooms >= 3

-- Every row with its location label.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km, price, property_type, listed_at, source, description, concat_ws(', ', city, district) AS location FROM listings

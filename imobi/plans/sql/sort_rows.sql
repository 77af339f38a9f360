-- Every row, priciest first.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km, price, property_type, listed_at, source, description FROM listings ORDER BY price DESC NULLS LAST, listing_id ASC

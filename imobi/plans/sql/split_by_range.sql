-- Rows labelled by price band.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km, price, property_type, listed_at, source, description,
       CASE WHEN price < 500000 THEN 'below' WHEN price <= 800000 THEN 'within' ELSE 'above' END AS price_band
FROM listings WHERE price IS NOT NULL

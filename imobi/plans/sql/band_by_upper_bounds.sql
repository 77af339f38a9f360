-- Every row with its bedroom band.
SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km, price, property_type, listed_at, source, description,
       CASE WHEN bedrooms <= 2 THEN '1-2' WHEN bedrooms <= 4 THEN '3-4' ELSE '4+' END AS bedroom_band
FROM listings

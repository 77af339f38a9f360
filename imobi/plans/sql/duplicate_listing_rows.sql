-- Listing rows repeated with identical values in every column.
SELECT listing_id, listed_at, count(*) AS copies
FROM listings
GROUP BY listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km,
         price, property_type, listed_at, source, description
HAVING count(*) > 1

-- Null count per listings column.
SELECT 'listing_id' AS column_name, count(*) - count(listing_id) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'city' AS column_name, count(*) - count(city) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'district' AS column_name, count(*) - count(district) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'area_m2' AS column_name, count(*) - count(area_m2) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'bedrooms' AS column_name, count(*) - count(bedrooms) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'bathrooms' AS column_name, count(*) - count(bathrooms) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'year_built' AS column_name, count(*) - count(year_built) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'distance_km' AS column_name, count(*) - count(distance_km) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'price' AS column_name, count(*) - count(price) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'property_type' AS column_name, count(*) - count(property_type) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'listed_at' AS column_name, count(*) - count(listed_at) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'source' AS column_name, count(*) - count(source) AS null_count, count(*) AS total_rows FROM listings
UNION ALL
SELECT 'description' AS column_name, count(*) - count(description) AS null_count, count(*) AS total_rows FROM listings

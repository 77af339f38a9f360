-- One row per listing row and plausibility rule it breaks.
SELECT listing_id, listed_at, 'area_not_positive' AS rule FROM listings WHERE area_m2 <= 0
UNION ALL
SELECT listing_id, listed_at, 'price_not_positive' FROM listings WHERE price <= 0
UNION ALL
SELECT listing_id, listed_at, 'negative_rooms' FROM listings WHERE bedrooms < 0 OR bathrooms < 0
UNION ALL
SELECT listing_id, listed_at, 'negative_distance' FROM listings WHERE distance_km < 0
UNION ALL
SELECT listing_id, listed_at, 'built_after_listing' FROM listings
WHERE year_built > year(timezone('UTC', listed_at))

-- Rows per city, center zone and price band.
SELECT city, CASE WHEN distance_km < 5 THEN 'near' WHEN distance_km > 5 THEN 'far' END AS zone, CASE WHEN price < 500000 THEN 'below' WHEN price <= 800000 THEN 'within' WHEN price > 800000 THEN 'above' END AS price_band, count(*) AS listing_count
FROM listings
WHERE (distance_km < 5 OR distance_km > 5) AND price IS NOT NULL
GROUP BY 1, 2, 3

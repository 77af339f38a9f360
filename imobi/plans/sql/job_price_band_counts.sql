-- Listings per price band and city; the null city counts 0.
SELECT CASE WHEN price < 500000 THEN 'below' WHEN price <= 800000 THEN 'within' WHEN price > 800000 THEN 'above' END AS price_band, city, count(city) AS listing_count
FROM listings
WHERE price IS NOT NULL
GROUP BY 1, 2

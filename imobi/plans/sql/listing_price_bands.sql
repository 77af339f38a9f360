-- Priced listings labelled by price band.
SELECT listing_id, city, price, CASE WHEN price < 500000 THEN 'below' WHEN price <= 800000 THEN 'within' WHEN price > 800000 THEN 'above' END AS price_band
FROM listings
WHERE price IS NOT NULL

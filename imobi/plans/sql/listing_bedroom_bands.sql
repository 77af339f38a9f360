-- Every listing with its bedroom band.
SELECT listing_id, bedrooms, price, CASE WHEN bedrooms <= 2 THEN '1-2' WHEN bedrooms <= 4 THEN '3-4' ELSE '4+' END AS bedroom_band
FROM listings

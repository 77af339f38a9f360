-- Bedroom count as a double.
SELECT listing_id, CAST(bedrooms AS DOUBLE) AS bedrooms FROM listings

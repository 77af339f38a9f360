-- Every listing with its location label.
SELECT listing_id, city, district, concat_ws(', ', city, district) AS location
FROM listings

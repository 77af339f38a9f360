-- listing_id with its location label.
SELECT listing_id, concat_ws(', ', city, district) AS location FROM listings

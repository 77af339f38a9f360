-- listing_id, city, district and price of every row.
SELECT listing_id, city, district, price FROM listings

-- Listings over 1,200,000 built after 2015, priciest first.
SELECT listing_id, city, district, year_built, price
FROM listings
WHERE price > 1200000 AND year_built > 2015
ORDER BY price DESC, listing_id ASC

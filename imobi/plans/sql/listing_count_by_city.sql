-- Listings per city; the null city counts 0.
SELECT city, count(city) AS listing_count
FROM listings
GROUP BY city

-- Large expensive listings per city; the null city counts 0.
SELECT city, count(city) AS listing_count
FROM listings
WHERE area_m2 > 100 AND price > 1000000
GROUP BY city

-- Rows with a city per city.
SELECT city, count(city) AS listing_count FROM listings GROUP BY city

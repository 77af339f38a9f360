-- Mean price per square metre per city.
SELECT city, CAST(round_even(CAST(avg(price / area_m2) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price_m2, count(*) AS priced_listings
FROM listings
WHERE price IS NOT NULL AND area_m2 > 0
GROUP BY city

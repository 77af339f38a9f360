-- Rows, rounded mean price and mean price per m2 per city and property type.
SELECT city, property_type, count(*) AS listings,
       CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price,
       CAST(round_even(CAST(avg(CASE WHEN area_m2 > 0 THEN price / area_m2 END) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price_m2
FROM listings
GROUP BY city, property_type

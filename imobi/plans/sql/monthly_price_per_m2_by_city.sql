-- Priced rows with an area and their rounded mean price per m2, per city and UTC month.
SELECT city, strftime(timezone('UTC', listed_at), '%Y-%m') AS month, count(*) AS priced_listings,
       CAST(round_even(CAST(avg(price / area_m2) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price_m2
FROM listings
WHERE price IS NOT NULL AND area_m2 > 0
GROUP BY 1, 2

-- Rows and rounded mean price per city and UTC month.
SELECT city, strftime(timezone('UTC', listed_at), '%Y-%m') AS month, count(*) AS listings,
       CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price
FROM listings
GROUP BY 1, 2

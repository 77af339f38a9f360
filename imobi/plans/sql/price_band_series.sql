-- One series per price band of listing counts per city.
SELECT CASE WHEN price < 500000 THEN 'below' WHEN price <= 800000 THEN 'within' WHEN price > 800000 THEN 'above' END AS series, city AS category, CAST(count(city) AS DOUBLE) AS value,
       CAST(NULL AS DOUBLE) AS error
FROM listings
WHERE price IS NOT NULL
GROUP BY 1, 2

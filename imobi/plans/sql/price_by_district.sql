-- Mean price per district name across cities, priciest first.
SELECT district, avg(price) AS mean_price
FROM listings
GROUP BY district
ORDER BY mean_price DESC NULLS LAST, district ASC NULLS FIRST

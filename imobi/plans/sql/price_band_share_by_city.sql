-- Share of each city's priced listings per price band.
SELECT city, count(*) AS priced_listings,
       count(*) FILTER (WHERE price < 500000) / count(*) AS below_share,
       count(*) FILTER (WHERE price >= 500000 AND price <= 800000) / count(*) AS within_share,
       count(*) FILTER (WHERE price > 800000) / count(*) AS above_share
FROM listings
WHERE price IS NOT NULL
GROUP BY city

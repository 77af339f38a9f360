-- Mean price near and far from the center per city, and the gap.
SELECT city,
       avg(price) FILTER (WHERE distance_km < 5) AS near_mean,
       avg(price) FILTER (WHERE distance_km > 5) AS far_mean,
       avg(price) FILTER (WHERE distance_km < 5) - avg(price) FILTER (WHERE distance_km > 5) AS price_gap
FROM listings
WHERE distance_km < 5 OR distance_km > 5
GROUP BY city

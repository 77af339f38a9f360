-- Recent premium listings per location.
SELECT concat_ws(', ', city, district) AS location, count(*) AS listing_count
FROM listings
WHERE price > 1200000 AND year_built > 2015
GROUP BY 1

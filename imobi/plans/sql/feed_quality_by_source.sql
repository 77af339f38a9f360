-- Per feed: rows, exact repeats, rows without a price, implausible rows.
WITH g AS (
  SELECT source, price, area_m2, bedrooms, bathrooms, distance_km, year_built, listed_at,
         count(*) AS n
  FROM listings
  GROUP BY listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km,
           price, property_type, listed_at, source, description
)
SELECT source, sum(n) AS rows, sum(n - 1) AS repeated_rows,
       sum(CASE WHEN price IS NULL THEN n ELSE 0 END) AS unpriced_rows,
       sum(CASE WHEN coalesce(area_m2 <= 0 OR price <= 0 OR bedrooms < 0 OR bathrooms < 0
                              OR distance_km < 0
                              OR year_built > year(timezone('UTC', listed_at)), false)
                THEN n ELSE 0 END) AS implausible_rows
FROM g
GROUP BY source

-- Listings under different identifiers that offer the same property.
WITH RECURSIVE rows AS (
  SELECT DISTINCT listing_id, hash(lower(trim(strip_accents(city), ' ')), lower(trim(strip_accents(district), ' ')),
                                   area_m2, bedrooms, bathrooms, year_built, distance_km) AS property
  FROM listings
  WHERE city IS NOT NULL AND district IS NOT NULL AND area_m2 IS NOT NULL AND bedrooms IS NOT NULL
    AND bathrooms IS NOT NULL AND year_built IS NOT NULL AND distance_km IS NOT NULL
),
links AS (
  SELECT DISTINCT a.listing_id AS a, b.listing_id AS b
  FROM rows a JOIN rows b ON a.property = b.property AND a.listing_id <> b.listing_id
),
reach AS (
  SELECT a, b FROM links
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
p AS (SELECT a AS listing_id, min(least(a, b)) AS property_id FROM reach GROUP BY a)
SELECT listing_id, property_id, count(*) OVER (PARTITION BY property_id) AS property_listings FROM p

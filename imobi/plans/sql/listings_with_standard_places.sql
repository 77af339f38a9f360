-- Listings with each city and district in its most frequent spelling.
WITH names AS (
  SELECT 'city' AS part, city AS spelling FROM listings WHERE city IS NOT NULL
  UNION ALL SELECT 'district', district FROM listings WHERE district IS NOT NULL
),
k AS (
  SELECT part, lower(trim(strip_accents(spelling), ' ')) AS key, trim(nfc_normalize(spelling), ' ') AS name, count(*) AS n
  FROM names GROUP BY ALL
),
best AS (
  SELECT part, key, name FROM k
  QUALIFY row_number() OVER (PARTITION BY part, key ORDER BY n DESC, name) = 1
)
SELECT listing_id, listed_at, c.name AS city, d.name AS district
FROM listings
LEFT JOIN best c ON c.part = 'city' AND c.key = lower(trim(strip_accents(city), ' '))
LEFT JOIN best d ON d.part = 'district' AND d.key = lower(trim(strip_accents(district), ' '))

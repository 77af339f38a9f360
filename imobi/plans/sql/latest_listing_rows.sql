-- One row per listing_id: its latest version.
SELECT listing_id, listed_at, price, city, district
FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id
                               ORDER BY listed_at DESC, price DESC NULLS LAST,
                                        city DESC NULLS LAST, district DESC NULLS LAST) AS rnk
  FROM listings
) t
WHERE rnk = 1

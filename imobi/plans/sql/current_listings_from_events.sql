-- Current state of every listing from its change events.
WITH ev AS (
  SELECT DISTINCT * FROM listing_events
),
latest AS (
  SELECT listing_id, kind, event_time FROM (
    SELECT listing_id, kind, event_time,
           row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) AS rnk
    FROM ev) t WHERE rnk = 1
),
priced AS (
  SELECT listing_id, price FROM (
    SELECT listing_id, price,
           row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) AS rnk
    FROM ev WHERE kind IN ('listed', 'price_changed') AND price IS NOT NULL) t WHERE rnk = 1
),
listed AS (
  SELECT * FROM (
    SELECT listing_id, city, district, area_m2, bedrooms, bathrooms, year_built, distance_km,
           row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) AS rnk
    FROM ev WHERE kind = 'listed') t WHERE rnk = 1
)
SELECT l.listing_id,
       CASE WHEN l.kind = 'delisted' THEN 'delisted' ELSE 'active' END AS status,
       p.price, s.city, s.district, s.area_m2, s.bedrooms, s.bathrooms, s.year_built,
       s.distance_km, l.event_time AS updated_at
FROM latest l
LEFT JOIN priced p ON p.listing_id = l.listing_id
LEFT JOIN listed s ON s.listing_id = l.listing_id

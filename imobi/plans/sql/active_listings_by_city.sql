-- Active and delisted listings per city, with the mean active price.
WITH ev AS (
  SELECT DISTINCT * FROM listing_events
),
latest AS (
  SELECT listing_id, kind FROM (
    SELECT listing_id, kind,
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
  SELECT listing_id, city FROM (
    SELECT listing_id, city,
           row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) AS rnk
    FROM ev WHERE kind = 'listed') t WHERE rnk = 1
),
state AS (
  SELECT l.listing_id, s.city, p.price, l.kind <> 'delisted' AS active
  FROM latest l
  LEFT JOIN priced p ON p.listing_id = l.listing_id
  LEFT JOIN listed s ON s.listing_id = l.listing_id
)
SELECT city, sum(CASE WHEN active THEN 1 ELSE 0 END) AS active_listings,
       sum(CASE WHEN active THEN 0 ELSE 1 END) AS delisted_listings,
       CAST(round_even(CAST(avg(CASE WHEN active THEN price END) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_active_price
FROM state
GROUP BY city

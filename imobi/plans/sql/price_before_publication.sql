WITH quotes AS (
  SELECT listing_id, event_time, arg_max(price, event_id) AS price
  FROM listing_events WHERE kind IN ('listed', 'price_changed') AND price IS NOT NULL
  GROUP BY listing_id, event_time
)
SELECT l.listing_id, l.listed_at, l.price, q.price AS previous_price, q.event_time AS previous_at
FROM listings l ASOF LEFT JOIN quotes q ON l.listing_id = q.listing_id AND l.listed_at > q.event_time

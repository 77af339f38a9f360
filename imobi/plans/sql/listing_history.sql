-- Periods of unchanged status and price of each listing.
WITH m AS (
  SELECT listing_id, event_time,
         CASE WHEN arg_max(kind, event_id) = 'delisted' THEN 'delisted' ELSE 'active' END AS status,
         arg_max(price, event_id) FILTER (kind <> 'delisted' AND price IS NOT NULL) AS own
  FROM listing_events GROUP BY listing_id, event_time
),
s AS (
  SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY listing_id ORDER BY event_time) AS price FROM m
),
b AS (
  SELECT *, lag(status) OVER w AS old_status, lag(price) OVER w AS old_price
  FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY event_time)
)
SELECT listing_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY listing_id ORDER BY event_time) AS valid_to, status, price
FROM b WHERE status IS DISTINCT FROM old_status OR price IS DISTINCT FROM old_price

-- Price changes per listing: count, first and latest price.
WITH ev AS (SELECT DISTINCT event_id, listing_id, kind, event_time, price FROM listing_events),
pe AS (
  SELECT listing_id, price,
         row_number() OVER (PARTITION BY listing_id ORDER BY event_time ASC, event_id ASC) AS first_rnk,
         row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) AS last_rnk
  FROM ev WHERE kind IN ('listed', 'price_changed') AND price IS NOT NULL
),
ch AS (
  SELECT listing_id, count(*) AS changes FROM ev WHERE kind = 'price_changed' GROUP BY listing_id
),
fl AS (
  SELECT listing_id, max(price) FILTER (WHERE first_rnk = 1) AS first_price,
         max(price) FILTER (WHERE last_rnk = 1) AS last_price
  FROM pe GROUP BY listing_id
)
SELECT ch.listing_id, ch.changes, fl.first_price, fl.last_price,
       CASE WHEN fl.first_price <> 0
            THEN (fl.last_price - fl.first_price) / fl.first_price * 100 END AS change_pct
FROM ch LEFT JOIN fl ON fl.listing_id = ch.listing_id

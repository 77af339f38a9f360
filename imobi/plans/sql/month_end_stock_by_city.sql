-- Listings on the market at each month's end and their mean asking price, per city.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(event_time)::TIMESTAMP),
                                date_trunc('month', max(event_time)::TIMESTAMP), INTERVAL 1 MONTH)) AS m
  FROM listing_events
),
s AS (
  SELECT m, listing_id, arg_max(kind, (event_time, event_id)) AS kind,
         arg_max(ROW(city), (event_time, event_id)) FILTER (kind = 'listed') AS c,
         arg_max(price, (event_time, event_id)) FILTER (kind <> 'delisted' AND price IS NOT NULL) AS price
  FROM months JOIN listing_events ON event_time::TIMESTAMP < m + INTERVAL 1 MONTH
  GROUP BY m, listing_id
)
SELECT strftime(m, '%Y-%m') AS month, c[1] AS city, count(*) AS active_listings, avg(price) AS mean_price
FROM s WHERE kind <> 'delisted' GROUP BY 1, 2

-- Returns to the market per city of the returning listed event: count, listings,
-- mean (rounded) and longest days off the market since the first delisting.
WITH ev AS (SELECT DISTINCT event_id, listing_id, kind, event_time, city FROM listing_events),
s AS (
  SELECT *, coalesce(sum(CASE WHEN kind = 'listed' THEN 1 ELSE 0 END) OVER (
              PARTITION BY listing_id ORDER BY event_time, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM ev
),
d AS (
  SELECT listing_id, run, event_time AS delisted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, run ORDER BY event_time, event_id) AS rnk
    FROM s WHERE kind = 'delisted') t WHERE rnk = 1
),
l AS (SELECT listing_id, run, event_time AS relisted_at, city FROM s WHERE kind = 'listed'),
g AS (
  SELECT l.listing_id, l.city,
         (epoch_us(l.relisted_at) - epoch_us(d.delisted_at)) / 86400000000.0 AS days_off
  FROM l JOIN d ON l.listing_id = d.listing_id AND l.run = d.run
)
SELECT city, count(*) AS relistings, count(DISTINCT listing_id) AS listings,
       CAST(round_even(CAST(avg(days_off) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_days_off,
       CAST(max(days_off) AS DOUBLE) AS max_days_off
FROM g
GROUP BY city

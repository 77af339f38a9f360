-- Completed spells on the market between listing and delisting.
WITH ev AS (SELECT DISTINCT event_id, listing_id, kind, event_time, city FROM listing_events),
s AS (
  SELECT *, coalesce(sum(CASE WHEN kind = 'delisted' THEN 1 ELSE 0 END) OVER (
              PARTITION BY listing_id ORDER BY event_time, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spell
  FROM ev
),
l AS (
  SELECT listing_id, spell, event_time AS listed_at, city FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, spell ORDER BY event_time, event_id) AS rnk
    FROM s WHERE kind = 'listed') t WHERE rnk = 1
),
d AS (SELECT listing_id, spell, event_time AS delisted_at FROM s WHERE kind = 'delisted')
SELECT d.listing_id, l.listed_at, d.delisted_at,
       CAST((epoch_us(d.delisted_at) - epoch_us(l.listed_at)) / 86400000000.0 AS DOUBLE) AS days_on_market,
       l.city
FROM d JOIN l ON l.listing_id = d.listing_id AND l.spell = d.spell

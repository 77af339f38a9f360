-- Completed spells per city, the share that ended below the opening price, and the mean drop.
WITH ev AS (SELECT DISTINCT event_id, listing_id, kind, event_time, price, city FROM listing_events),
s AS (
  SELECT *, coalesce(sum(CASE WHEN kind = 'delisted' THEN 1 ELSE 0 END) OVER (
              PARTITION BY listing_id ORDER BY event_time, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spell
  FROM ev
),
o AS (
  SELECT listing_id, spell, min((event_time, event_id)) AS opened, arg_min(ROW(city), (event_time, event_id)) AS c
  FROM s WHERE kind = 'listed' GROUP BY listing_id, spell
),
p AS (
  SELECT s.listing_id, s.spell, any_value(o.c)[1] AS city, bool_or(kind = 'delisted') AS completed,
         arg_min(price, (event_time, event_id)) FILTER (kind <> 'delisted' AND price IS NOT NULL) AS first_price,
         arg_max(price, (event_time, event_id)) FILTER (kind <> 'delisted' AND price IS NOT NULL) AS last_price
  FROM s JOIN o ON s.listing_id = o.listing_id AND s.spell = o.spell AND (s.event_time, s.event_id) >= o.opened
  GROUP BY s.listing_id, s.spell
)
SELECT city, count(*) AS completed_spells,
       count(*) FILTER (last_price < first_price) / count(*) AS drop_share,
       avg(first_price - last_price) FILTER (last_price < first_price) AS mean_drop
FROM p WHERE completed GROUP BY city

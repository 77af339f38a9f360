WITH events AS (
  SELECT DISTINCT event_id, listing_id, kind, event_time, city FROM listing_events
), numbered AS (
  SELECT *, coalesce(sum(CASE WHEN kind = 'delisted' THEN 1 ELSE 0 END) OVER (
    PARTITION BY listing_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spell
  FROM events
), spells AS (
  SELECT arg_min(struct_pack(city := city), struct_pack(t := event_time, i := event_id)) FILTER (kind = 'listed') AS opening,
         min(event_time) FILTER (kind = 'listed') AS begin, max(event_time) FILTER (kind = 'delisted') AS finish
  FROM numbered GROUP BY listing_id, spell HAVING begin IS NOT NULL
), lengths AS (
  SELECT opening.city AS city, finish IS NOT NULL AS finished,
         CAST((epoch_us(coalesce(finish, (SELECT max(event_time) FROM listing_events))) - epoch_us(begin)) // 86400000000 AS INTEGER) AS day
  FROM spells
), days AS (
  SELECT city, day, CAST(sum(count(*)) OVER (PARTITION BY city ORDER BY day DESC) AS BIGINT) AS at_risk,
         count(*) FILTER (finished) AS delisted
  FROM lengths GROUP BY city, day
)
SELECT d.city, d.day, d.at_risk, d.delisted,
       (SELECT product(1 - e.delisted / e.at_risk) FROM days e
        WHERE e.city IS NOT DISTINCT FROM d.city AND e.day <= d.day) AS share_still_listed
FROM days d WHERE d.delisted > 0

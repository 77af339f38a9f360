-- Delivery delay of the change feed per kind.
WITH ev AS (SELECT DISTINCT event_id, kind, event_time, ingested_at FROM listing_events),
d AS (
  SELECT kind, (epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0 AS delay_h FROM ev
)
SELECT kind, count(*) AS events, count(*) FILTER (WHERE delay_h > 1) AS late_events,
       CAST(max(delay_h) AS DOUBLE) AS max_delay_hours
FROM d
GROUP BY kind

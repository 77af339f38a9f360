-- Distinct listed events and their rounded mean price per city and UTC week (Monday start).
WITH ev AS (
  SELECT DISTINCT event_id, event_time, city, price FROM listing_events WHERE kind = 'listed'
)
SELECT city, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week_start,
       count(*) AS new_listings,
       CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_price
FROM ev
GROUP BY 1, 2

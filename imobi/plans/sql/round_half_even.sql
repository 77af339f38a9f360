-- area_m2 / 8 rounded half-even.
SELECT listing_id, CAST(round_even(CAST(area_m2 / 8 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS rounded FROM listings

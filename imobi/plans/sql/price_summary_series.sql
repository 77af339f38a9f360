-- One bar: the mean price with its rounded deviation.
SELECT 'mean_price' AS series, 'listings' AS category, avg(price) AS value,
       CAST(round_even(CAST(stddev_samp(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS error
FROM listings

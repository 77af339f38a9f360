-- Mean price and rounded deviation.
SELECT avg(price) AS mean, CAST(round_even(CAST(stddev_samp(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS stddev FROM listings

-- Mean price and rounded sample deviation.
SELECT avg(price) AS mean_price, CAST(round_even(CAST(stddev_samp(price) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS stddev_price
FROM listings

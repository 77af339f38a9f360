-- Mean bedroom count and rounded sample deviation.
SELECT avg(CAST(bedrooms AS DOUBLE)) AS mean_bedrooms,
       CAST(round_even(CAST(stddev_samp(CAST(bedrooms AS DOUBLE)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS stddev_bedrooms
FROM listings

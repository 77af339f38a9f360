-- Mean area and rounded sample deviation.
SELECT avg(area_m2) AS mean_area, CAST(round_even(CAST(stddev_samp(area_m2) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS stddev_area
FROM listings

SELECT city_id,
       round_even(round(avg(area), 9), 0) AS area_mean,
       round(10 * round(round(100 * stddev_samp(area), 7)) / nullif(area_mean, 0)) / 10 AS area_cv_pct
FROM units
GROUP BY city_id

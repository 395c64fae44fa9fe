SELECT city_id, count(area) AS measured, stddev_samp(area) AS area_sd FROM units GROUP BY city_id

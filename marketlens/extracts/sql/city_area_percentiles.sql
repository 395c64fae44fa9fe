SELECT city_id,
       quantile_disc(area, 0.01) AS p01,
       quantile_disc(area, 0.5) AS p50,
       quantile_disc(area, 0.99) AS p99
FROM units
GROUP BY city_id

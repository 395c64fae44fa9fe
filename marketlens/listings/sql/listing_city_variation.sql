SELECT round(avg(unit_price_avg))::BIGINT AS unit_price_mean,
       round(1000 * round(stddev_samp(unit_price_avg)) / nullif(unit_price_mean, 0)) / 10
           AS unit_price_cv_pct,
       round_even(avg(area_avg), 0)::BIGINT AS area_mean,
       round(10 * round(100 * stddev_samp(area_avg)) / nullif(area_mean, 0)) / 10 AS area_cv_pct
FROM ${listing_city_scorecard}

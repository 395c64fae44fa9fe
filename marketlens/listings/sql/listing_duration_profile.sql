WITH closed AS (
    SELECT * FROM ${listing_sample} WHERE days_listed IS NOT NULL
), figures AS (
    SELECT duration,
           region,
           count(*) AS listings,
           round(sum(unit_price) / count(*))::BIGINT AS unit_price_avg,
           round(stddev_samp(unit_price))::BIGINT AS unit_price_sd,
           quantile_disc(unit_price, 0.5) AS unit_price_median,
           round_even(round(avg(area), 9), 0)::BIGINT AS area_avg,
           round_even(round(stddev_samp(area), 9), 0)::BIGINT AS area_sd,
           quantile_disc(area, 0.5) AS area_median,
           quantile_disc(balconies, 0.5) AS balconies_median,
           quantile_disc(rooms, 0.5) AS rooms_median
    FROM closed
    GROUP BY duration, region
), balcony_modes AS (
    SELECT duration, region, balconies AS balconies_mode
    FROM closed
    GROUP BY duration, region, balconies
    QUALIFY rank() OVER (PARTITION BY duration, region ORDER BY count(balconies) DESC) = 1
), room_modes AS (
    SELECT duration, region, rooms AS rooms_mode
    FROM closed
    GROUP BY duration, region, rooms
    QUALIFY rank() OVER (PARTITION BY duration, region ORDER BY count(rooms) DESC) = 1
)
SELECT *
FROM figures NATURAL JOIN balcony_modes NATURAL JOIN room_modes
WHERE balconies_mode IS NOT NULL

SELECT count(*) AS purchases,
       sum(amount)::DECIMAL(28, 2) AS amount_sum,
       min(amount) AS amount_min,
       max(amount) AS amount_max,
       avg(amount) AS amount_avg,
       round(median(amount::DECIMAL(28, 3)), 2)::DECIMAL(18, 2) AS amount_median,
       round(stddev_samp(amount)::DECIMAL(28, 9), 2)::DOUBLE AS amount_sd
FROM purchases

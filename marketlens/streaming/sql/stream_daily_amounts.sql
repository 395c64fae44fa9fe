SELECT purchased_at::DATE AS purchased_on,
       count(*) AS purchases,
       count(*) - count(amount) AS missing_amounts,
       sum(amount)::DECIMAL(28, 2) AS amount_sum,
       min(amount) AS amount_min,
       max(amount) AS amount_max,
       avg(amount) AS amount_avg,
       stddev_samp(amount) AS amount_sd
FROM purchases
GROUP BY ALL

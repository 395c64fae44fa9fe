WITH items AS (
    SELECT item_id,
           count(*) AS purchases,
           count(*) FILTER (amount = 0) AS zeros,
           round(sum(amount) * 100 / count(amount)) AS mean_cents,
           round(round(100 * stddev_samp(amount), 7)) AS sd_cents
    FROM purchases
    GROUP BY item_id
)
SELECT item_id,
       purchases,
       round(1000 * zeros / purchases) / 1000 AS zero_share,
       mean_cents / 100 AS amount_avg,
       sd_cents / 100 AS amount_sd,
       round(1000 * sd_cents / nullif(mean_cents, 0)) / 10 AS cv_pct
FROM items

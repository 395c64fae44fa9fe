SELECT date_trunc('month', purchased_at)::DATE AS month_start, median(amount::DOUBLE) AS amount_median
FROM purchases
GROUP BY ALL

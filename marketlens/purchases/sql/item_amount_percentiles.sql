SELECT item_id,
       count(*) AS amounts,
       list(amount ORDER BY amount)[(amounts + 99) // 100] AS p01,
       list(amount ORDER BY amount)[(amounts + 1) // 2] AS p50,
       list(amount ORDER BY amount)[(99 * amounts + 99) // 100] AS p99,
       quantile_cont(amount::DOUBLE, 0.25) AS lower_quartile,
       quantile_cont(amount::DOUBLE, 0.5) AS median,
       quantile_cont(amount::DOUBLE, 0.75) AS upper_quartile
FROM purchases
WHERE amount IS NOT NULL
GROUP BY item_id

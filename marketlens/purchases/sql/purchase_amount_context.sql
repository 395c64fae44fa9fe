SELECT txn_id,
       amount,
       count(amount) OVER (PARTITION BY item_id) AS item_amounts,
       avg(amount) OVER (PARTITION BY item_id) AS item_avg,
       avg(amount) OVER (PARTITION BY user_id) AS user_avg,
       avg(amount) OVER () AS overall_avg,
       stddev_samp(amount) OVER () AS overall_sd
FROM purchases

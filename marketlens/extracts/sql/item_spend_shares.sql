SELECT item_id,
       sum(amount)::DECIMAL(28, 2) AS spend,
       sum(amount)::DOUBLE / sum(sum(amount)) OVER () AS spend_share
FROM purchases
WHERE amount > 0
GROUP BY item_id

SELECT item_id, amount, count(*) AS purchases
FROM purchases
WHERE amount > 0
GROUP BY item_id, amount
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY item_id)

SELECT item_id, count(user_id) // nullif(count(DISTINCT user_id), 0) AS purchases_per_buyer
FROM purchases
WHERE amount > 0
GROUP BY item_id

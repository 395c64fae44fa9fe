SELECT item_id, count(DISTINCT user_id) AS users, count(DISTINCT txn_id) AS transactions
FROM purchases
GROUP BY item_id

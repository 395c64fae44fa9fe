SELECT user_id, count(*) AS purchases
FROM purchases
WHERE amount > 0 AND user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 25

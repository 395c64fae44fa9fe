SELECT user_id, purchased_at::DATE AS purchased_on
FROM purchases
WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY user_id, purchased_on

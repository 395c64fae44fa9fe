SELECT * FROM players WHERE user_id IN (SELECT user_id FROM purchases WHERE amount > 0)

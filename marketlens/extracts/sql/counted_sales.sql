SELECT * FROM purchases WHERE coalesce(amount > 0, true)

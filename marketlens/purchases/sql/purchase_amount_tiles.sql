SELECT txn_id, amount, ntile(100) OVER (ORDER BY amount DESC, txn_id)::INTEGER AS tile
FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0)

SELECT 'zero' AS anomaly, * FROM purchases WHERE amount = 0
UNION ALL SELECT 'missing', * FROM purchases WHERE amount IS NULL
UNION ALL SELECT 'negative', * FROM purchases WHERE amount < 0
UNION ALL SELECT 'undated', * FROM purchases WHERE purchased_at IS NULL

SELECT DISTINCT purchases.*, segment_id, payer, players.user_id IS NOT NULL AS registered
FROM purchases LEFT JOIN players ON players.user_id = purchases.user_id

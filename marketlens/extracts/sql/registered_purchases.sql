SELECT txn_id, purchases.user_id, amount, players.user_id AS player_id, segment_id, payer
FROM purchases JOIN players ON purchases.user_id = players.user_id

SELECT txn_id,
       user_id,
       purchased_at::DATE AS purchased_on,
       lag(purchased_on) OVER (PARTITION BY user_id ORDER BY purchased_at, txn_id) AS previous_on,
       (purchased_on - previous_on)::INTEGER AS gap_days
FROM purchases
WHERE user_id IS NOT NULL AND purchased_at IS NOT NULL

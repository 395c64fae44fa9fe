SELECT txn_id::VARCHAR AS txn_id, amount::BIGINT AS whole_amount, purchased_at::DATE AS purchased_on
FROM purchases

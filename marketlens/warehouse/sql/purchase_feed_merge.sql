WITH original AS (
    SELECT DISTINCT * FROM purchases
), winners AS (
    SELECT txn_id, user_id, item_id, amount, purchased_at
    FROM ${purchase_feed_load}
    JOIN (SELECT record_id, received_at FROM purchase_feed) USING (record_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, record_id DESC) = 1
), changes AS (
    SELECT * FROM winners EXCEPT SELECT * FROM original
)
SELECT *, 'unchanged' AS outcome FROM original ANTI JOIN changes USING (txn_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN original USING (txn_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN original USING (txn_id)

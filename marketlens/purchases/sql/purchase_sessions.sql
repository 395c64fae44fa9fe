WITH pauses AS (
    SELECT *,
           purchased_at - lag(purchased_at) OVER (PARTITION BY user_id ORDER BY purchased_at, txn_id)
               AS pause
    FROM (SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND purchased_at IS NOT NULL)
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (pause > INTERVAL 30 MINUTE)
               OVER (PARTITION BY user_id ORDER BY purchased_at, txn_id) AS session_no
    FROM pauses
)
SELECT txn_id,
       user_id,
       session_no,
       row_number() OVER visit AS step_no,
       (sum(if(amount > 0, amount, 0)) OVER visit)::DECIMAL(28, 2) AS session_spend
FROM numbered
WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY purchased_at, txn_id)

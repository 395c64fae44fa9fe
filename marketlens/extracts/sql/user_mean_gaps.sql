WITH counts AS (
    SELECT user_id, count(*) FILTER (amount > 0) AS positive_purchases
    FROM purchases
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), gaps AS (
    SELECT user_id, round(avg(gap_days))::BIGINT AS gap_days FROM ${purchase_gaps} GROUP BY user_id
)
SELECT * FROM counts LEFT JOIN gaps USING (user_id)

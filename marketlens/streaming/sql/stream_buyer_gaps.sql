WITH users AS (
    SELECT user_id,
           count(*) FILTER (amount > 0) AS positive_purchases,
           (list(purchased_at ORDER BY purchased_at) FILTER (amount > 0))[25] AS qualified_at,
           max(purchased_at::DATE) AS last_on
    FROM purchases
    WHERE purchased_at IS NOT NULL
    GROUP BY user_id
)
SELECT users.*, gap_days FROM users JOIN ${user_mean_gaps} USING (user_id)

WITH paid AS (
    SELECT DISTINCT * FROM purchases
    WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL
), buyers AS (
    SELECT user_id,
           ((SELECT max(purchased_at::DATE) FROM paid) - max(purchased_at::DATE))::INTEGER
               AS recency_days,
           count(*) AS purchases,
           sum(amount)::DECIMAL(28, 2) AS spend
    FROM paid
    GROUP BY user_id
)
SELECT *,
       ntile(5) OVER (ORDER BY recency_days DESC, user_id)::INTEGER AS recency_score,
       ntile(5) OVER (ORDER BY purchases, user_id)::INTEGER AS frequency_score,
       ntile(5) OVER (ORDER BY spend, user_id)::INTEGER AS spend_score
FROM buyers

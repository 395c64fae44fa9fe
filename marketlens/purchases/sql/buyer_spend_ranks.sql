WITH buyers AS (
    SELECT user_id, count(*) AS purchases, sum(amount)::DECIMAL(28, 2) AS spend
    FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0 AND user_id IS NOT NULL)
    GROUP BY user_id
)
SELECT *,
       spend::DOUBLE / sum(spend) OVER () AS spend_share,
       dense_rank() OVER (ORDER BY spend DESC) AS spend_rank,
       dense_rank() OVER (ORDER BY purchases DESC) AS purchases_rank
FROM buyers

SELECT user_id, payer, count(*) AS purchases, sum(amount)::DECIMAL(28, 2) AS spend
FROM players LEFT JOIN purchases USING (user_id)
WHERE amount > 0
GROUP BY ALL

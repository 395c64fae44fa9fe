SELECT date_trunc('month', purchased_at)::DATE AS month_start,
       segment_id,
       if(payer = 1, 'paying', 'non_paying') AS payer_group,
       count(*) AS transactions,
       sum(amount)::DECIMAL(28, 2) AS spend
FROM (SELECT DISTINCT * FROM purchases) JOIN players USING (user_id)
WHERE amount > 0 AND purchased_at IS NOT NULL
GROUP BY ALL

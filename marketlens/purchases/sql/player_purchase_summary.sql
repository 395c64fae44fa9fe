SELECT user_id,
       payer,
       segment,
       coalesce(sum(copies), 0)::BIGINT AS logged_rows,
       count(txn_id) AS transactions,
       count(amount) AS priced,
       count(*) FILTER (amount = 0) AS zero_priced,
       count(DISTINCT item_id) AS distinct_items,
       count(DISTINCT purchased_at::DATE) AS active_days,
       sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS spend,
       min(purchased_at::DATE) AS first_on,
       max(purchased_at::DATE) AS last_on
FROM players
LEFT JOIN segments USING (segment_id)
LEFT JOIN (SELECT *, count(*) AS copies FROM purchases GROUP BY ALL) USING (user_id)
GROUP BY ALL

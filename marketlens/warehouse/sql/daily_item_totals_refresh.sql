SELECT purchased_at::DATE AS purchased_on,
       item_id,
       count(*) AS transactions,
       count(*) FILTER (amount = 0) AS zero_amounts,
       sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS spend,
       count(DISTINCT user_id) FILTER (amount > 0) AS buyers
FROM (SELECT DISTINCT * FROM purchases)
GROUP BY ALL

SELECT monthname(purchased_at) AS month,
       count(*) AS purchases,
       sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS spend
FROM purchases
GROUP BY ALL

SELECT purchased_at::DATE AS purchased_on,
       count(*) AS purchases,
       round(1000 * count(*) FILTER (amount = 0) / count(*)) / 1000 AS zero_share
FROM purchases
GROUP BY ALL

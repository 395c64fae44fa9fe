SELECT unnest(['zero', 'missing']) AS anomaly,
       unnest([count(*) FILTER (amount = 0), count(*) - count(amount)]) AS purchases
FROM purchases

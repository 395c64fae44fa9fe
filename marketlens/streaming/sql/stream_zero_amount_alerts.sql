WITH placed AS (
    SELECT amount,
           time_bucket(INTERVAL 6 HOUR, purchased_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM purchases
    WHERE purchased_at IS NOT NULL
)
SELECT window_start,
       count(*) AS purchases,
       count(*) FILTER (amount = 0) AS zero_amounts,
       zero_amounts / count(*) AS zero_share,
       zero_amounts >= 3 AND 20 * zero_amounts > count(*) AS alert
FROM placed
GROUP BY window_start

WITH sums AS (
    SELECT user_id, date_trunc('month', purchased_at)::DATE AS month_start, sum(amount) AS now,
           min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY user_id, month_start
), earlier AS (
    SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, now AS was FROM sums
)
SELECT month_start,
       CASE WHEN now IS NULL THEN 'lapsed' WHEN month_start = first_month THEN 'new'
            WHEN was IS NULL THEN 'returned' WHEN now > was THEN 'grew'
            WHEN now < was THEN 'shrank' ELSE 'steady' END AS movement,
       count(*) AS users,
       coalesce(sum(was), 0)::DECIMAL(28, 2) AS spend_before,
       coalesce(sum(now), 0)::DECIMAL(28, 2) AS spend,
       (spend - spend_before)::DECIMAL(28, 2) AS spend_change
FROM sums FULL JOIN earlier USING (user_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM sums)
GROUP BY 1, 2

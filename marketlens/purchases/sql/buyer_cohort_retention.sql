WITH paid AS (
    SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY user_id))::DATE AS cohort
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM paid GROUP BY cohort
), months AS (
    SELECT cohort,
           date_diff('month', cohort, purchased_at::DATE)::INTEGER AS months_since,
           count(DISTINCT user_id) AS buyers,
           sum(amount)::DECIMAL(28, 2) AS spend
    FROM paid
    GROUP BY ALL
)
SELECT cohort,
       months_since,
       cohort_size,
       buyers,
       buyers / cohort_size AS retention,
       spend,
       (sum(spend) OVER (PARTITION BY cohort ORDER BY months_since))::DECIMAL(28, 2) AS spend_to_date
FROM months JOIN sizes USING (cohort)

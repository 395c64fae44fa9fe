WITH paid AS (
    SELECT DISTINCT *, purchased_at::DATE AS bought_on FROM purchases
    WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY))::DATE AS report_date
    FROM paid
)
SELECT report_date,
       sum(if(bought_on = report_date, amount, 0))::DECIMAL(28, 2) AS spend,
       count(DISTINCT user_id) FILTER (bought_on = report_date) AS buyers_1d,
       count(DISTINCT user_id) FILTER (bought_on > report_date - 7) AS buyers_7d,
       count(DISTINCT user_id) AS buyers_30d
FROM calendar LEFT JOIN paid ON bought_on BETWEEN report_date - 29 AND report_date
GROUP BY report_date

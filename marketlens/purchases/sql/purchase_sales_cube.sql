WITH paid AS (
    SELECT DISTINCT *, date_trunc('month', purchased_at)::DATE AS month_start,
           if(payer = 1, 'paying', 'non_paying') AS payer_group
    FROM purchases JOIN players USING (user_id) WHERE amount > 0
)
SELECT grouping(month_start, segment_id, payer_group, item_id)::INTEGER AS totalled,
       month_start, segment_id, payer_group, item_id, count(*) AS transactions,
       sum(amount)::DECIMAL(28, 2) AS spend, count(DISTINCT user_id) AS buyers
FROM paid GROUP BY CUBE (month_start, segment_id, payer_group, item_id) HAVING count(*) > 0

SELECT segment,
       count(user_id) AS users,
       nullif(count(*) FILTER (payer = 1 AND segment IS NOT NULL), 0) AS payers,
       round(1000 * payers / users) / 1000 AS payer_share
FROM segments LEFT JOIN players USING (segment_id)
GROUP BY segment

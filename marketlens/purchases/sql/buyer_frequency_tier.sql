SELECT user_id,
       payer,
       positive_purchases,
       gap_days,
       ['low', 'moderate', 'high'][ntile(3) OVER (ORDER BY gap_days DESC NULLS FIRST, user_id)] AS tier
FROM players JOIN ${user_mean_gaps} USING (user_id)
WHERE positive_purchases >= 25

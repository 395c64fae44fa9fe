SELECT if(payer = 1, 'paying', 'non_paying') AS payer_group,
       count(DISTINCT user_id) AS buyers,
       count(DISTINCT txn_id) // buyers AS purchases_per_buyer,
       round_even(sum(amount) * 100 / (100 * buyers), 0)::BIGINT AS spend_per_buyer
FROM purchases JOIN players USING (user_id)
WHERE amount > 0
GROUP BY payer

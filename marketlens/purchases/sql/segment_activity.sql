WITH funnel AS (
    SELECT segment_id,
           count(DISTINCT user_id) AS users,
           count(DISTINCT paid.user_id) AS buyers,
           count(DISTINCT paid.user_id) FILTER (payer = 1) AS paying,
           count(txn_id) AS bought,
           sum(amount) * 100 AS cents
    FROM players LEFT JOIN ${paid_purchases} paid USING (user_id)
    GROUP BY segment_id
)
SELECT segment,
       users,
       buyers,
       round(1000 * buyers / users) / 1000 AS buyer_share,
       round(1000 * paying / buyers) / 1000 AS payer_share_of_buyers,
       round(bought / buyers)::BIGINT AS purchases_per_buyer,
       round_even(cents / (100 * bought), 0)::BIGINT AS amount_per_purchase,
       round_even(cents / (100 * buyers), 0)::BIGINT AS spend_per_buyer
FROM funnel JOIN segments USING (segment_id)
WHERE paying > 0
ORDER BY buyers DESC

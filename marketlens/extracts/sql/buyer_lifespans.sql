SELECT user_id,
       min(purchased_on) AS first_on,
       max(purchased_on) AS last_on,
       (last_on - first_on)::INTEGER AS span_days
FROM ${buyer_active_days}
GROUP BY user_id

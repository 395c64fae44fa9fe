SELECT user_id,
       min(purchased_at) AS started_at,
       max(purchased_at) AS ended_at,
       max(step_no) AS transactions,
       max(session_spend) AS spend
FROM ${purchase_sessions} JOIN purchases USING (txn_id, user_id)
GROUP BY user_id, session_no

SELECT *, count(*) OVER own AS segment_users, count(payer) OVER own AS segment_flagged
FROM players
WINDOW own AS (PARTITION BY segment_id)

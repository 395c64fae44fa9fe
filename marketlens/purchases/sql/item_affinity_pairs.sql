WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM (
        SELECT DISTINCT user_id, item_id
        FROM purchases
        WHERE amount > 0 AND user_id IS NOT NULL AND item_id IS NOT NULL
    )
)
SELECT a.item_id AS item_a,
       b.item_id AS item_b,
       count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_id) FROM owned) / (a.buyers * b.buyers) AS lift
FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
HAVING count(*) >= 5

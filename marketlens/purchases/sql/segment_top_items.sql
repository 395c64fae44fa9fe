WITH items AS (
    SELECT segment_id,
           item_id,
           item,
           count(DISTINCT user_id) AS buyers,
           sum(amount)::DECIMAL(28, 2) AS spend
    FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0)
    JOIN players USING (user_id)
    JOIN segments USING (segment_id)
    JOIN shop_items USING (item_id)
    GROUP BY ALL
)
SELECT segment_id,
       row_number() OVER (PARTITION BY segment_id ORDER BY buyers DESC, spend DESC, item_id)::INTEGER
           AS place,
       item_id,
       item,
       buyers,
       spend,
       buyers / users AS reach
FROM items JOIN ${segment_sizes} USING (segment_id)
QUALIFY place <= 10

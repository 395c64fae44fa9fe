SELECT DISTINCT user_id, item
FROM ${counted_sales} JOIN shop_items USING (item_id)
WHERE user_id IS NOT NULL

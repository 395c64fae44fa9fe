SELECT item,
       count(*) AS sales,
       count(DISTINCT user_id) AS buyers,
       count(*) / sum(count(*)) OVER () AS sales_share,
       dense_rank() OVER (ORDER BY count(*) DESC) AS sales_rank
FROM ${counted_sales} JOIN shop_items USING (item_id)
GROUP BY item

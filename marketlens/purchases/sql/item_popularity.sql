WITH items AS (
    SELECT item,
           count(txn_id) FILTER (coalesce(amount > 0, true)) AS sales,
           count(DISTINCT user_id) FILTER (coalesce(amount > 0, true)) AS buyers
    FROM shop_items LEFT JOIN purchases USING (item_id)
    GROUP BY item
    HAVING sales > 0 OR bool_or(txn_id IS NULL)
)
SELECT item,
       sales,
       sales / (SELECT nullif(sum(sales), 0) FROM items) AS sales_share,
       buyers,
       buyers / (SELECT nullif(count(*), 0) FROM players) AS buyer_share
FROM items
ORDER BY sales DESC

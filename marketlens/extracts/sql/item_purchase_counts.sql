SELECT item_id, item, count(txn_id) AS purchases
FROM shop_items LEFT JOIN purchases USING (item_id)
GROUP BY ALL

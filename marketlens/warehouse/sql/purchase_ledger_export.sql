SELECT row_number() OVER (ORDER BY purchased_at::DATE NULLS LAST, amount DESC NULLS FIRST, txn_id)
           AS line_no,
       txn_id,
       purchased_at::DATE AS purchased_on,
       user_id,
       item_id,
       amount
FROM (SELECT DISTINCT * FROM purchases)

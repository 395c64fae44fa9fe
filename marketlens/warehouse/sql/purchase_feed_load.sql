WITH stripped AS (
    SELECT *, trim(amount_text, ' ') AS amount_part, trim(time_text, ' ') AS time_part
    FROM purchase_feed
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_part, '-?[0-9]{1,16}(\.[0-9][0-9]?)?')
                THEN try_cast(amount_part AS DECIMAL(18, 2)) END AS amount,
           try_strptime(time_part, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS moment,
           CASE WHEN year(moment) >= 1970 AND time_part IN (
                    strftime(moment, '%Y-%m-%d'),
                    strftime(moment, '%Y-%m-%d %H:%M:%S'),
                    strftime(moment, '%Y-%m-%dT%H:%M:%S'))
                THEN moment END AS purchased_at
    FROM stripped
)
SELECT record_id,
       txn_id,
       user_id,
       item_id,
       amount,
       purchased_at,
       CASE WHEN txn_id IS NULL THEN 'no_txn_id'
            WHEN amount IS NULL AND amount_part <> '' THEN 'bad_amount'
            WHEN purchased_at IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status
FROM parsed

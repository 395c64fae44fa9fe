WITH repricings AS (
    SELECT DISTINCT listing_id, changed_at, update_id, price
    FROM listing_updates
    WHERE price > 0 AND change_type <> 'delete'
), series AS (
    SELECT * FROM repricings
    UNION ALL
    SELECT listing_id, NULL, NULL, price
    FROM listings SEMI JOIN repricings USING (listing_id)
    WHERE price > 0
)
SELECT *,
       lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST, update_id)
           AS previous_price
FROM series

SELECT listing_id, published_on, days_listed, price, update_id AS last_update_id
FROM listing_updates
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type <> 'delete'
UNION ALL
SELECT *, NULL FROM listings ANTI JOIN listing_updates USING (listing_id)

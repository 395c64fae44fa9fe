WITH states AS (
    SELECT listing_id,
           changed_at,
           if(change_type = 'delete', NULL, struct_pack(published_on, days_listed, price)) AS state
    FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY listing_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT listing_id, NULL, struct_pack(published_on, days_listed, price) FROM listings
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM effective
)
SELECT listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST)::INTEGER AS version_no,
       changed_at AS valid_from,
       valid_to,
       unnest(state)
FROM periods
WHERE state IS NOT NULL

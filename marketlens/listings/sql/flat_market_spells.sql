WITH adverts AS (
    SELECT *, coalesce(group_id, listing_id) AS flat_id
    FROM listings
    JOIN (SELECT listing_id, removed_on FROM ${removal_dates}) USING (listing_id)
    LEFT JOIN (SELECT listing_id, group_id FROM ${listing_repost_groups}) USING (listing_id)
)
SELECT flat_id,
       count(*) AS adverts,
       first(price ORDER BY published_on, listing_id) FILTER (price > 0) AS first_price,
       last(price ORDER BY published_on, listing_id) FILTER (price > 0) AS last_price,
       min(published_on) AS first_published_on,
       if(count(days_listed) = count(*), max(removed_on) FILTER (days_listed >= 0), NULL)
           AS last_removed_on,
       (last_removed_on - first_published_on)::INTEGER AS days_on_market
FROM adverts
GROUP BY flat_id

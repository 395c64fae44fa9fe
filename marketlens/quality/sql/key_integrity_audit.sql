WITH links (link, child_keys, parent_keys) AS (
    SELECT 'listings.listing_id', list(listing_id), (SELECT list(listing_id) FROM units) FROM listings
    UNION ALL
    SELECT 'units.listing_id', list(listing_id), (SELECT list(listing_id) FROM listings) FROM units
    UNION ALL
    SELECT 'units.city_id', list(city_id), (SELECT list(city_id) FROM cities) FROM units
    UNION ALL
    SELECT 'units.type_id', list(type_id), (SELECT list(type_id) FROM settlement_types) FROM units
    UNION ALL
    SELECT 'players.segment_id', list(segment_id), (SELECT list(segment_id) FROM segments) FROM players
    UNION ALL
    SELECT 'purchases.user_id', list(user_id), (SELECT list(user_id) FROM players) FROM purchases
    UNION ALL
    SELECT 'purchases.item_id', list(item_id), (SELECT list(item_id) FROM shop_items) FROM purchases
), children AS (
    SELECT link, unnest(child_keys) AS id, true AS child FROM links
), parents AS (
    SELECT link, unnest(parent_keys) AS id, true AS parent FROM links
)
SELECT link,
       count(child) AS child_rows,
       count(child) FILTER (id IS NULL) AS null_keys,
       count(id) FILTER (parent IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
       count(parent) FILTER (child IS NULL) AS unused_parents
FROM (SELECT link FROM links)
LEFT JOIN (SELECT * FROM children FULL JOIN parents USING (link, id)) USING (link)
GROUP BY link

WITH loaded AS (
  SELECT 'listings' AS table_name, year(published_on)::INTEGER AS year, count(*) AS loaded_rows,
    count(listing_id) + count(published_on) + count(days_listed) + count(price) AS filled_values
  FROM listings GROUP BY ALL
  UNION ALL SELECT 'units', NULL, count(*),
    count(listing_id) + count(city_id) + count(type_id) + count(area) + count(rooms)
      + count(balconies) + count(ceiling_height)
  FROM units
  UNION ALL SELECT 'cities', NULL, count(*), count(city_id) + count(city) FROM cities
  UNION ALL SELECT 'settlement_types', NULL, count(*), count(type_id) + count(settlement_type)
  FROM settlement_types
  UNION ALL SELECT 'players', NULL, count(*), count(user_id) + count(segment_id) + count(payer)
  FROM players
  UNION ALL SELECT 'segments', NULL, count(*), count(segment_id) + count(segment) FROM segments
  UNION ALL SELECT 'shop_items', NULL, count(*), count(item_id) + count(item) FROM shop_items
  UNION ALL SELECT 'purchases', year(purchased_at)::INTEGER, count(*),
    count(txn_id) + count(user_id) + count(item_id) + count(amount) + count(purchased_at)
  FROM purchases GROUP BY ALL
)
SELECT * FROM loaded WHERE loaded_rows > 0

SELECT listing_id AS advert_no,
       published_on AS on_market_since,
       price / 1000000 AS price_millions,
       days_listed IS NOT NULL AS closed
FROM listings

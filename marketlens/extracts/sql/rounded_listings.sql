SELECT listing_id, round(price, -3) AS price, round_even(days_listed, 0) AS days_listed
FROM listings

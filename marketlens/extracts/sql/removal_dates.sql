SELECT listing_id, published_on, published_on + round_even(days_listed, 0)::INTEGER AS removed_on
FROM listings

SELECT listing_id, published_on, price FROM listings WHERE days_listed IS NULL

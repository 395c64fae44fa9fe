SELECT listing_id, published_on, days_listed, price FROM listings

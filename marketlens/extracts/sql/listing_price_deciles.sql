SELECT listing_id, price, ntile(10) OVER (ORDER BY price, listing_id)::INTEGER AS decile
FROM listings
WHERE price IS NOT NULL

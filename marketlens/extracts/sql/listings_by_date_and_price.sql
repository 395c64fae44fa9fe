SELECT * FROM listings ORDER BY published_on NULLS LAST, price DESC NULLS FIRST, listing_id

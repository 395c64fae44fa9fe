SELECT * FROM listings JOIN units USING (listing_id)

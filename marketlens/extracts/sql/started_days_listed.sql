SELECT listing_id, ceil(days_listed)::BIGINT AS started_days
FROM listings
WHERE days_listed IS NOT NULL

SELECT listing_id, price, avg(price) OVER () AS market_avg, stddev_samp(price) OVER () AS market_sd
FROM listings

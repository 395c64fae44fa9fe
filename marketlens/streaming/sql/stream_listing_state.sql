SELECT city_id,
       count(*) - count(days_listed) AS open_listings,
       count(days_listed) AS closed_listings,
       avg(price) FILTER (days_listed IS NULL AND price > 0) AS open_price_avg
FROM ${listing_updates_merge} LEFT JOIN units USING (listing_id)
GROUP BY city_id

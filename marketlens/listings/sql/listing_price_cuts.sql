SELECT listing_id,
       first(price ORDER BY changed_at NULLS FIRST, update_id) AS first_price,
       last(price ORDER BY changed_at NULLS FIRST, update_id) AS last_price,
       count(*) FILTER (price < previous_price) AS cuts,
       count(*) FILTER (price > previous_price) AS raises,
       max(previous_price - price) FILTER (price < previous_price) AS largest_cut,
       min(changed_at) FILTER (price < previous_price) AS first_cut_at
FROM ${listing_price_steps}
GROUP BY listing_id

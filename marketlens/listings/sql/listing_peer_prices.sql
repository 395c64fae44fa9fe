SELECT listing_id,
       price / area AS unit_price,
       count(*) OVER peer_group AS peers,
       quantile_disc(price / area, 0.5) OVER peer_group AS peer_median,
       unit_price / peer_median AS price_ratio
FROM listings JOIN units USING (listing_id)
WHERE area > 0 AND price / area BETWEEN 20000 AND 340000
  AND city_id IS NOT NULL AND rooms IS NOT NULL AND published_on IS NOT NULL
WINDOW peer_group AS (PARTITION BY city_id, rooms, year(published_on))

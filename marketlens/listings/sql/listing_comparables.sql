WITH flats AS (
    SELECT * FROM listings JOIN units USING (listing_id) WHERE price > 0 AND area > 0
), pairs AS (
    SELECT o.listing_id,
           c.listing_id AS comparable_id,
           round(abs(o.area - c.area), 4) AS area_gap,
           c.price AS comparable_price,
           c.published_on
    FROM flats o JOIN flats c USING (city_id, rooms)
    WHERE o.days_listed IS NULL AND c.days_listed IS NOT NULL
      AND o.published_on - c.published_on BETWEEN 0 AND 365
)
SELECT listing_id,
       row_number() OVER (
           PARTITION BY listing_id ORDER BY area_gap, published_on DESC, comparable_id
       )::INTEGER AS place,
       comparable_id,
       area_gap,
       comparable_price
FROM pairs
QUALIFY place <= 5

WITH RECURSIVE adverts AS (
    SELECT * FROM listings JOIN units USING (listing_id) WHERE price > 0
), links AS (
    SELECT a.listing_id, b.listing_id AS other_id
    FROM adverts a JOIN adverts b USING (city_id, area, rooms, ceiling_height)
    WHERE a.listing_id <> b.listing_id
      AND abs(a.published_on - b.published_on) <= 30
      AND 100 * greatest(a.price, b.price) <= 102 * least(a.price, b.price)
), reachable (listing_id, other_id) AS (
    SELECT listing_id, listing_id FROM links
    UNION
    SELECT r.listing_id, l.other_id FROM reachable r JOIN links l ON l.listing_id = r.other_id
)
SELECT r.listing_id,
       min(other_id) AS group_id,
       count(*) AS group_size,
       min(published_on) AS first_published_on
FROM reachable r JOIN listings ON listings.listing_id = r.other_id
GROUP BY r.listing_id

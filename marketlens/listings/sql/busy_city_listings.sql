WITH outlying AS (
    SELECT * FROM ${listing_sample} WHERE region = 'outer'
), busy AS (
    SELECT city, count(*) AS city_listings
    FROM outlying
    GROUP BY city
    QUALIFY row_number() OVER (ORDER BY city_listings DESC, city NULLS LAST)
            <= ceil(count(*) OVER () / 2)
)
SELECT listing_id, city, city_listings, unit_price, area, days_listed
FROM outlying JOIN busy USING (city)

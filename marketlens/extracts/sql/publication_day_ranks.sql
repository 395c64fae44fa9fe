SELECT published_on,
       count(*) AS listings,
       count(days_listed) AS closed,
       dense_rank() OVER (ORDER BY count(*) DESC) AS listings_rank,
       dense_rank() OVER (ORDER BY count(days_listed) DESC) AS closed_rank
FROM listings
WHERE published_on IS NOT NULL
GROUP BY published_on

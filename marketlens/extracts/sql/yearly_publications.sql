SELECT make_date(year(published_on), 1, 1) AS year_start,
       count(*) AS listings,
       min(published_on) AS first_on,
       max(published_on) AS last_on
FROM listings
GROUP BY ALL

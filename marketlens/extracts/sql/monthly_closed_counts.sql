SELECT date_trunc('month', published_on)::DATE AS month_start,
       count(*) AS listings,
       count(days_listed) AS closed
FROM listings
GROUP BY ALL

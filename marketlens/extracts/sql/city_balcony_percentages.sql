SELECT city_id,
       round(1000 * count(*) FILTER (balconies > 0) / nullif(count(balconies), 0)) / 10 AS balcony_pct
FROM units
GROUP BY city_id

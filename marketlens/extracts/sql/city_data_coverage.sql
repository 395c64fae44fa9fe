SELECT city_id,
       count(*) AS units,
       count(balconies) AS with_balconies,
       count(ceiling_height) AS with_ceiling_height
FROM units
GROUP BY city_id

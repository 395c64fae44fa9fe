SELECT *, max(units) OVER (PARTITION BY city_id) AS most_units
FROM (SELECT city_id, rooms, count(rooms) AS units FROM units GROUP BY ALL)

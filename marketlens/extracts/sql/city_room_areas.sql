SELECT city_id, rooms, count(*) AS units, avg(area) AS area_avg FROM units GROUP BY ALL

SELECT listing_id, city_id, area, avg(area) OVER (PARTITION BY city_id) AS city_area_avg FROM units

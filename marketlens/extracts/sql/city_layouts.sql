SELECT DISTINCT city_id, rooms, balconies FROM units

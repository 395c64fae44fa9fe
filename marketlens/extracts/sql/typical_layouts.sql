WITH usual_rooms AS (
    SELECT city_id, type_id, rooms
    FROM units
    WHERE rooms IS NOT NULL
    GROUP BY city_id, type_id, rooms
    QUALIFY rank() OVER (PARTITION BY city_id, type_id ORDER BY count(*) DESC) = 1
), usual_balconies AS (
    SELECT city_id, type_id, balconies
    FROM units
    WHERE balconies IS NOT NULL
    GROUP BY city_id, type_id, balconies
    QUALIFY rank() OVER (PARTITION BY city_id, type_id ORDER BY count(*) DESC) = 1
)
SELECT * FROM usual_rooms JOIN usual_balconies USING (city_id, type_id)

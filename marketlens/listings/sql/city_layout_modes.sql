WITH counts (city_id, measure, mode_value, unit_count) AS (
    SELECT city_id, 'rooms', rooms, count(rooms) FROM units GROUP BY ALL
    UNION ALL
    SELECT city_id, 'balconies', balconies, count(*) FROM units WHERE balconies IS NOT NULL GROUP BY ALL
)
SELECT * FROM counts QUALIFY unit_count = max(unit_count) OVER (PARTITION BY city_id, measure)

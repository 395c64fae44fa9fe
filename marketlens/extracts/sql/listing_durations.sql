WITH classes (name, first_day, last_day) AS (
    VALUES ('month', '-inf'::DOUBLE, 30), ('quarter', 31, 90), ('half_year', 91, 180)
)
SELECT listing_id, days_listed, coalesce(name, 'longer') AS duration
FROM listings LEFT JOIN classes ON days_listed BETWEEN first_day AND last_day

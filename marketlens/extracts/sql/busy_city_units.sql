WITH busy AS (
    SELECT city_id
    FROM units
    GROUP BY city_id
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, city_id NULLS LAST) <= ceil(count(*) OVER () / 2)
)
SELECT * FROM units SEMI JOIN busy USING (city_id)

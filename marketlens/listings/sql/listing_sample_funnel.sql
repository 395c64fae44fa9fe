WITH in_towns AS (
    SELECT listing_id
    FROM ${plausible_units}
    JOIN cities USING (city_id)
    JOIN settlement_types USING (type_id)
    WHERE settlement_type = 'town'
), cleaned AS ${listing_sample},
steps (step, stage, remaining) AS (
    SELECT 1, 'units', count(*) FROM units
    UNION ALL SELECT 2, 'trimmed', count(*) FROM ${plausible_units}
    UNION ALL SELECT 3, 'in_towns', count(*) FROM in_towns
    UNION ALL SELECT 4, 'advertised', count(*) FROM in_towns JOIN listings USING (listing_id)
    UNION ALL SELECT 5, 'in_price_range', count(*) FROM cleaned
    UNION ALL SELECT 6, 'closed', count(days_listed) FROM cleaned
    UNION ALL SELECT 7, 'in_years', count(days_listed) FROM cleaned
              WHERE year(published_on) BETWEEN 2015 AND 2018
)
SELECT *, coalesce(lag(remaining) OVER (ORDER BY step) - remaining, 0) AS dropped
FROM steps

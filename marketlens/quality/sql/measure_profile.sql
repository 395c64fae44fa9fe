WITH measures (measure, readings) AS (
    SELECT 'listings.days_listed', list(days_listed) FROM listings
    UNION ALL SELECT 'listings.price', list(price) FROM listings
    UNION ALL SELECT 'units.area', list(area) FROM units
    UNION ALL SELECT 'units.rooms', list(rooms) FROM units
    UNION ALL SELECT 'units.balconies', list(balconies) FROM units
    UNION ALL SELECT 'units.ceiling_height', list(ceiling_height) FROM units
    UNION ALL SELECT 'players.payer', list(payer) FROM players
    UNION ALL SELECT 'purchases.amount', list(amount) FROM purchases
)
SELECT measure,
       count(present) AS table_rows,
       count(present) - count(reading) AS null_values,
       count(*) FILTER (reading = 0) AS zero_values,
       count(*) FILTER (reading < 0) AS negative_values,
       count(DISTINCT reading) AS distinct_values,
       min(reading) AS min_value,
       max(reading) AS max_value,
       avg(reading) AS mean_value,
       stddev_samp(reading) AS sd_value
FROM (SELECT measure FROM measures)
LEFT JOIN (SELECT measure, unnest(readings) AS reading, true AS present FROM measures) USING (measure)
GROUP BY measure

SELECT listing_id,
       city,
       if(city = 'Port Velmora', 'core', 'outer') AS region,
       published_on,
       listings.days_listed,
       duration,
       flats.area,
       rooms,
       balconies,
       unit_price
FROM ${plausible_units} flats
JOIN cities USING (city_id)
JOIN settlement_types USING (type_id)
JOIN listings USING (listing_id)
JOIN ${listing_durations} USING (listing_id)
JOIN ${listing_unit_prices} USING (listing_id)
WHERE settlement_type = 'town' AND unit_price BETWEEN 20000 AND 340000

SELECT listing_id, city, settlement_type, area, rooms
FROM units NATURAL JOIN cities NATURAL JOIN settlement_types

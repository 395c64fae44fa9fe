WITH measurements AS (
    UNPIVOT (SELECT listing_id, city_id, area, rooms, balconies, ceiling_height FROM units)
    ON area, rooms, balconies, ceiling_height INTO NAME measure VALUE reading
), outliers AS (
    SELECT listing_id
    FROM measurements
    WINDOW own AS (PARTITION BY measure, city_id), pooled AS (PARTITION BY measure)
    QUALIFY reading >= if(count(*) OVER own >= 100,
                          quantile_disc(reading, 0.99) OVER own,
                          quantile_disc(reading, 0.99) OVER pooled)
         OR measure = 'ceiling_height'
        AND reading <= if(count(*) OVER own >= 100,
                          quantile_disc(reading, 0.01) OVER own,
                          quantile_disc(reading, 0.01) OVER pooled)
)
SELECT listing_id, city_id, area, rooms, balconies, ceiling_height
FROM units ANTI JOIN outliers USING (listing_id)
WHERE area IS NOT NULL

WITH measured AS (
    SELECT listing_id, region, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['days_listed', 'unit_price', 'area', 'rooms', 'balconies']) AS measure,
           unnest([days_listed, unit_price, area, rooms, balconies]) AS value
    FROM ${listing_sample} WHERE days_listed IS NOT NULL
), pairs AS (
    SELECT region, a.measure AS measure_a, b.measure AS measure_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM measured a JOIN measured b USING (listing_id, region) WHERE a.place < b.place
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
              (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY region, measure_a, measure_b ORDER BY x NULLS LAST),
           by_y AS (PARTITION BY region, measure_a, measure_b ORDER BY y NULLS LAST)
)
SELECT region, measure_a, measure_b, count(x) AS listings,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y) FILTER (x IS NOT NULL), NULL)
           AS correlation
FROM ranked GROUP BY ALL

WITH spells AS (
    SELECT region,
           days_listed IS NOT NULL AS closed,
           coalesce(ceil(days_listed), (SELECT max(published_on) FROM listings) - published_on)::BIGINT
               AS day_no
    FROM ${listing_sample}
    WHERE published_on IS NOT NULL AND coalesce(days_listed, 0) >= 0
), endings AS (
    SELECT region,
           day_no,
           (SELECT count(*) FROM spells s WHERE s.region = e.region AND s.day_no >= e.day_no) AS at_risk,
           removed
    FROM (SELECT region, day_no, count(*) AS removed FROM spells WHERE closed GROUP BY ALL) e
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY region ORDER BY day_no) AS survival
FROM endings

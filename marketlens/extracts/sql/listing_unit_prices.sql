-- Whole millionths keep the quotient exact.
WITH scaled AS (
    SELECT listing_id,
           price,
           area,
           abs(price * 1e6)::HUGEINT AS dividend,
           nullif(abs(area * 1e6)::HUGEINT * 100, 0) AS divisor
    FROM listings JOIN units USING (listing_id)
)
SELECT listing_id,
       price,
       area,
       try_cast(sign(price * area) * 100 * ((2 * dividend + divisor) // (2 * divisor)) AS BIGINT)
           AS unit_price
FROM scaled

WITH months AS (
    SELECT city_id,
           date_trunc('month', published_on)::DATE AS month_start,
           count(*) AS listings,
           median(price / area) AS median_price
    FROM listings JOIN units USING (listing_id)
    WHERE area > 0 AND price / area BETWEEN 20000 AND 340000
      AND city_id IS NOT NULL AND published_on IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       100 * m.median_price / arg_min(m.median_price, m.month_start) OVER (PARTITION BY m.city_id)
           AS price_index,
       m.median_price / earlier.median_price AS year_ratio
FROM months m
LEFT JOIN months earlier
       ON earlier.city_id = m.city_id AND earlier.month_start = m.month_start - INTERVAL 1 YEAR

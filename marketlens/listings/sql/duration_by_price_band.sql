SELECT region,
       band::INTEGER AS band,
       count(*) AS listings,
       min(unit_price) AS price_from,
       max(unit_price) AS price_to,
       avg((duration = 'month')::INTEGER) AS month_share,
       avg((duration = 'quarter')::INTEGER) AS quarter_share,
       avg((duration = 'half_year')::INTEGER) AS half_year_share,
       avg((duration = 'longer')::INTEGER) AS longer_share,
       quantile_disc(days_listed, 0.5) AS days_median
FROM (
    SELECT *, ntile(5) OVER (PARTITION BY region ORDER BY unit_price, listing_id) AS band
    FROM ${listing_sample}
    WHERE days_listed IS NOT NULL
)
GROUP BY ALL

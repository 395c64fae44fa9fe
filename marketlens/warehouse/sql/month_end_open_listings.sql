WITH history AS ${listing_version_history},
month_ends AS (
    SELECT last_day(unnest(generate_series(
               date_trunc('month', min(least(valid_from, valid_to))),
               max(greatest(valid_from, valid_to)),
               INTERVAL 1 MONTH
           ))) AS month_end
    FROM history
)
SELECT month_end, count(*) AS open_listings, avg(price) FILTER (price > 0) AS open_price_avg
FROM month_ends
JOIN history
  ON coalesce(valid_from::DATE <= month_end, true) AND coalesce(valid_to::DATE > month_end, true)
WHERE days_listed IS NULL
GROUP BY month_end

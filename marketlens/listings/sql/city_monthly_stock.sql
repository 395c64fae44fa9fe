WITH spans AS (
    SELECT city_id,
           date_trunc('month', listings.published_on)::DATE AS published_in,
           date_trunc('month', removed_on)::DATE AS removed_in
    FROM listings
    JOIN units USING (listing_id)
    JOIN ${removal_dates} USING (listing_id)
    WHERE listings.published_on IS NOT NULL AND city_id IS NOT NULL AND coalesce(days_listed, 0) >= 0
), months AS (
    SELECT city_id,
           unnest(generate_series(
               min(published_in), (SELECT max(published_in) FROM spans), INTERVAL 1 MONTH
           ))::DATE AS month_start
    FROM spans
    GROUP BY city_id
), stock AS (
    SELECT city_id,
           month_start,
           count(*) FILTER (published_in = month_start) AS published,
           count(*) FILTER (removed_in = month_start) AS removed,
           count(*) FILTER (published_in <= month_start AND coalesce(removed_in > month_start, true))
               AS active
    FROM months JOIN spans USING (city_id)
    GROUP BY ALL
)
SELECT *, active / nullif(removed, 0) AS supply_months FROM stock

WITH closed AS (
    SELECT published_month, removed_month, unit_price, area
    FROM ${listing_sample}
    JOIN ${listing_calendar} USING (listing_id)
    WHERE removed_on IS NOT NULL
), arrivals AS (
    SELECT published_month AS month, count(*) AS published FROM closed GROUP BY ALL
), departures AS (
    SELECT removed_month AS month,
           count(*) AS removed,
           round(sum(unit_price) / (1000 * count(*)))::BIGINT * 1000 AS unit_price_avg,
           round(round(avg(area), 9))::BIGINT AS area_avg
    FROM closed
    GROUP BY ALL
)
SELECT month,
       published,
       dense_rank() OVER (ORDER BY -published) AS published_rank,
       removed,
       dense_rank() OVER (ORDER BY -removed) AS removed_rank,
       unit_price_avg,
       area_avg
FROM arrivals JOIN departures USING (month)

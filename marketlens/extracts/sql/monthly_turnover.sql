WITH dates AS ${removal_dates},
arrivals AS (
    SELECT date_trunc('month', published_on)::DATE AS month_start, count(*) AS published
    FROM dates
    GROUP BY ALL
), departures AS (
    SELECT date_trunc('month', removed_on)::DATE AS month_start, count(*) AS removed
    FROM dates
    GROUP BY ALL
)
SELECT * FROM arrivals JOIN departures USING (month_start)

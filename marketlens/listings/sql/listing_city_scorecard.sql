SELECT city,
       count(*) AS listings,
       round(100 * count(days_listed) / count(*)) / 100 AS closed_share,
       round(sum(unit_price) / (100 * count(*)))::BIGINT * 100 AS unit_price_avg,
       round_even(round(avg(area), 9), 0)::BIGINT AS area_avg,
       ceil(avg(days_listed::DECIMAL(18, 6)))::BIGINT AS days_listed_avg
FROM ${busy_city_listings}
GROUP BY city

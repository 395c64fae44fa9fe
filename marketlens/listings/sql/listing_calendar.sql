SELECT listing_id,
       make_date(year(published_on), 1, 1) AS published_year,
       monthname(published_on) AS published_month,
       removed_on,
       monthname(removed_on) AS removed_month,
       duration
FROM ${removal_dates}
JOIN ${listing_durations} USING (listing_id)
WHERE year(published_on) BETWEEN 2015 AND 2018

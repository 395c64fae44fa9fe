SELECT * FROM listings WHERE year(published_on) BETWEEN 2015 AND 2018

SELECT * FROM listings WHERE days_listed >= 31 AND days_listed <= 90

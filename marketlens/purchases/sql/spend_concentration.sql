WITH paid AS (
    SELECT DISTINCT * FROM purchases
    WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL
), yearly AS (
    SELECT year(purchased_at)::INTEGER AS purchase_year, user_id, sum(amount) AS spent
    FROM paid
    GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY purchase_year ORDER BY spent) AS from_bottom,
           row_number() OVER (PARTITION BY purchase_year ORDER BY spent DESC) AS from_top,
           count(*) OVER (PARTITION BY purchase_year) AS n
    FROM yearly
)
SELECT purchase_year,
       n AS buyers,
       sum(spent)::DECIMAL(28, 2) AS spend,
       sum(spent) FILTER (from_top <= ceil(n / 100)) / spend::DOUBLE AS top_1_share,
       sum(spent) FILTER (from_top <= ceil(n / 10)) / spend::DOUBLE AS top_10_share,
       sum((2 * from_bottom - n - 1) * spent) / (n * spend::DOUBLE) AS gini
FROM ranked
GROUP BY purchase_year, n

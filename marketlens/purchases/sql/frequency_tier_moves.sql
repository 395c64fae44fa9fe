WITH used AS (
    SELECT user_id,
           amount,
           year(purchased_at) AS in_year,
           purchased_at::DATE
               - lag(purchased_at::DATE) OVER (PARTITION BY user_id, in_year ORDER BY purchased_at) AS gap
    FROM purchases JOIN players USING (user_id)
    WHERE purchased_at IS NOT NULL
), tiers AS (
    SELECT user_id,
           in_year,
           ['low', 'moderate', 'high'][
               ntile(3) OVER (PARTITION BY in_year ORDER BY round(avg(gap)) DESC, user_id)
           ] AS tier
    FROM used
    GROUP BY user_id, in_year
    HAVING count(*) FILTER (amount > 0) >= 25
), moves AS (
    SELECT coalesce(a.user_id, b.user_id) AS user_id,
           coalesce(a.in_year, b.in_year - 1)::INTEGER AS from_year,
           coalesce(a.tier, 'none') AS from_tier,
           coalesce(b.tier, 'none') AS to_tier
    FROM tiers a FULL JOIN tiers b ON a.user_id = b.user_id AND a.in_year + 1 = b.in_year
)
SELECT from_year, from_tier, to_tier, count(*) AS users, count(*) FILTER (payer = 1) AS payers
FROM moves JOIN players USING (user_id)
WHERE from_year >= (SELECT min(in_year) FROM used) AND from_year < (SELECT max(in_year) FROM used)
GROUP BY ALL

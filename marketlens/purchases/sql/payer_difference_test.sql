WITH buyers AS (
  SELECT segment_id, payer, count(*) AS purchases, sum(amount) AS spend
  FROM players JOIN (SELECT DISTINCT * FROM purchases WHERE amount > 0) USING (user_id)
  WHERE payer IN (0, 1) GROUP BY user_id, segment_id, payer
), members AS (
  SELECT * FROM buyers WHERE segment_id IS NOT NULL
  UNION ALL SELECT NULL, payer, purchases, spend FROM buyers
), measured AS (
  SELECT segment_id, payer, 'purchases' AS measure, purchases AS value FROM members
  UNION ALL SELECT segment_id, payer, 'spend', spend FROM members
), ties AS (
  SELECT segment_id, measure, count(*) AS t, sum(payer) AS paying, sum(1 - payer) AS others,
    sum(sum(1 - payer)) OVER (PARTITION BY segment_id, measure ORDER BY value) AS others_at_most
  FROM measured GROUP BY segment_id, measure, value
), sums AS (
  SELECT segment_id, measure, sum(paying) AS a, sum(others) AS b, sum(t) AS n,
    sum(paying * (others_at_most - others / 2)) AS u, sum(t * t * t - t) AS tie_sum,
    count(*) AS different
  FROM ties GROUP BY ALL
)
SELECT segment_id, measure, a::BIGINT AS payers, b::BIGINT AS non_payers,
  u / nullif(a * b, 0) AS payer_ahead_share,
  CASE WHEN a * b > 0 AND different > 1
    THEN (u - a * b / 2) / sqrt(a * b * (n + 1 - tie_sum / (n * (n - 1))) / 12) END AS z_score
FROM sums

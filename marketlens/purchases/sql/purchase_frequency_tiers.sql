SELECT tier,
       count(*) AS buyers,
       count(*) FILTER (payer = 1) AS payers,
       round(1000 * payers / buyers) / 1000 AS payer_share,
       round(sum(gap_days) / count(gap_days))::BIGINT AS gap_days_avg
FROM ${buyer_frequency_tier}
GROUP BY tier
HAVING payers > 0
ORDER BY gap_days_avg NULLS LAST

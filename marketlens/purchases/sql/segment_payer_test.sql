WITH counts AS (
    SELECT segment_id, count(*) AS users, count(*) FILTER (payer = 1) AS payers
    FROM players JOIN segments USING (segment_id)
    WHERE payer IN (0, 1)
    GROUP BY segment_id
), compared AS (
    SELECT *,
           nullif(sum(users) OVER () - users, 0) AS rest,
           (sum(payers) OVER () - payers) / rest AS rest_share,
           sum(payers) OVER () / sum(users) OVER () AS pooled
    FROM counts
)
SELECT segment_id,
       users,
       payers,
       payers / users AS payer_share,
       (payer_share - rest_share) / sqrt(nullif(pooled * (1 - pooled), 0) * (1 / users + 1 / rest))
           AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS differs
FROM compared

SELECT count(*) AS users,
       nullif(count(*) FILTER (payer = 1), 0) AS payers,
       sum(payer) / count(payer) AS payer_share
FROM players

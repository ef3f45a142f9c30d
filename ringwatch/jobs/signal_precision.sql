-- begins with scored.cte
,
latest AS (
  SELECT DISTINCT ON (tx_id) tx_id, lower(trim(verdict)) AS verdict
  FROM payment_reviews WHERE decided_at IS NOT NULL AND verdict IS NOT NULL
  ORDER BY tx_id, decided_at DESC, review_id DESC
),
labelled AS (
  SELECT account_id, max(fraud) AS fraud
  FROM (
    SELECT unnest([x.nameOrig, x.nameDest]) AS account_id, CASE WHEN l.verdict = 'fraud' THEN 1 ELSE 0 END AS fraud
    FROM g x JOIN latest l ON l.tx_id = x.tx_id WHERE l.verdict IN ('fraud', 'legitimate')
  ) GROUP BY account_id
),
picked AS (
  SELECT unnest(['fan_out', 'fan_in', 'drain', 'transfer_cashout', 'dense_community', 'cycles', 'association', 'ringtoring', 'score_above_0', 'score_above_10']) AS rule,
         unnest([fan_out_flag, fan_in_flag, drain_flag, transfer_cashout_flag, dense_community_flag, cycles_flag, association_flag, ringtoring_flag,
                 CAST(risk_score > 0 AS INTEGER), CAST(risk_score > 10 AS INTEGER)]) AS flag, l.fraud
  FROM scored s LEFT JOIN labelled l ON l.account_id = s.account_id
),
counts AS (
  SELECT rule, count(*) FILTER (WHERE flag = 1) AS flagged, count(fraud) FILTER (WHERE flag = 1) AS labelled,
         count(*) FILTER (WHERE flag = 1 AND fraud = 1) AS fraudulent, count(*) FILTER (WHERE fraud = 1) AS everyone
  FROM picked GROUP BY rule
)
SELECT rule, flagged, labelled, fraudulent,
       CASE WHEN labelled > 0 THEN fraudulent / CAST(labelled AS DOUBLE) END AS precision,
       CASE WHEN everyone > 0 THEN fraudulent / CAST(everyone AS DOUBLE) END AS recall
FROM counts

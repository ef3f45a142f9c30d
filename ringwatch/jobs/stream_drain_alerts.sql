WITH counted AS (
  SELECT DISTINCT ON (tx_id) tx_id, nameOrig, nameDest, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig
  FROM payments
  WHERE step IS NOT NULL AND loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_hours(CAST(step + 72 AS BIGINT))
    AND nameOrig IN (SELECT id FROM accounts) AND nameDest IN (SELECT id FROM accounts)
)
SELECT t1.nameDest AS account_id, t1.tx_id AS in_tx_id, t2.tx_id AS out_tx_id
FROM counted t1 JOIN counted t2 ON t1.nameDest = t2.nameOrig
WHERE t2.step - t1.step > 0 AND t2.step - t1.step <= 2 AND t2.newbalanceOrig < t1.amount * CAST(0.1 AS DOUBLE)

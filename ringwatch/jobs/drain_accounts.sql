-- begins with graph.cte
,
drain_p AS (
  SELECT t1.nameOrig AS orig_id, t1.nameDest AS account_id, t2.nameDest AS dest_id,
         t1.tx_id AS in_tx_id, t2.tx_id AS out_tx_id, t1.step AS in_step, t2.step AS out_step,
         t1.amount AS in_amount, t2.newbalanceOrig AS balance_after
  FROM g t1 JOIN g t2 ON t1.nameDest = t2.nameOrig
  WHERE t2.step - t1.step > 0 AND t2.step - t1.step <= 2 AND t2.newbalanceOrig < t1.amount * CAST(0.1 AS DOUBLE)
),
drain AS (SELECT DISTINCT account_id FROM drain_p)
SELECT account_id FROM drain

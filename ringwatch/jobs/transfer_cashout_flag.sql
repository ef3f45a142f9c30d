-- begins with graph.cte
,
tc_p AS (
  SELECT t1.nameOrig AS orig_id, t1.nameDest AS mid_id, t2.nameDest AS dest_id,
         t1.tx_id AS t1_tx_id, t2.tx_id AS t2_tx_id, t1.step AS t1_step, t2.step AS t2_step,
         t1.amount AS t1_amount, t2.amount AS t2_amount
  FROM g t1 JOIN g t2 ON t1.nameDest = t2.nameOrig
  WHERE t1.type = 'TRANSFER' AND t2.type = 'CASH_OUT' AND t2.step - t1.step > 0 AND t2.step - t1.step <= 4
    AND t1.amount <> 0 AND abs(t1.amount - t2.amount) / t1.amount < 0.5
),
tc AS (SELECT orig_id AS account_id FROM tc_p UNION SELECT mid_id FROM tc_p UNION SELECT dest_id FROM tc_p)
SELECT account_id FROM tc

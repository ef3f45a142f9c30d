-- begins with graph.cte
,
p AS (SELECT *, ln(amount) AS log FROM g WHERE step >= 1 AND amount > 0 AND NOT isinf(amount)),
judged AS (
  SELECT a.tx_id, a.nameOrig AS account_id, a.step, a.amount, exp(avg(b.log)) AS usual_amount,
         (a.log - avg(b.log)) / greatest(stddev_pop(b.log), 0.1) AS score,
         CASE WHEN count(*) FILTER (WHERE b.nameDest = a.nameDest) = 0 THEN 1 ELSE 0 END AS new_recipient
  FROM p a JOIN p b ON b.nameOrig = a.nameOrig AND b.step < a.step
  GROUP BY a.tx_id, a.nameOrig, a.nameDest, a.step, a.amount, a.log
  HAVING count(*) >= 5 AND a.amount > max(b.amount)
)
SELECT * FROM judged WHERE score > 3

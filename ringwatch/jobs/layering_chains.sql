-- begins with graph.cte
,
p AS (SELECT tx_id, nameOrig, nameDest, step, amount FROM g WHERE step IS NOT NULL AND amount > 0),
link AS (
  SELECT a.tx_id AS first, b.tx_id AS next
  FROM p a JOIN p b ON b.nameOrig = a.nameDest AND b.step > a.step AND b.step <= a.step + 4
  WHERE abs(a.amount - b.amount) / a.amount < 0.5
)
SELECT s.tx_id, s.nameOrig AS account_id, s.step AS start_step, s.amount, CAST(c.length AS INTEGER) AS length,
       e.tx_id AS end_tx_id, e.nameDest AS end_account, e.step AS end_step
FROM (
  WITH RECURSIVE walk AS (
    SELECT tx_id AS start, tx_id AS last, 1 AS length FROM p WHERE tx_id NOT IN (SELECT next FROM link)
    UNION ALL
    SELECT w.start, l.next, w.length + 1 FROM walk w JOIN link l ON l.first = w.last
  )
  SELECT w.start, w.last, w.length,
         row_number() OVER (PARTITION BY w.start ORDER BY w.length DESC, x.step, w.last) AS best
  FROM walk w JOIN p x ON x.tx_id = w.last
) c JOIN p s ON s.tx_id = c.start JOIN p e ON e.tx_id = c.last
WHERE c.best = 1 AND c.length >= 3

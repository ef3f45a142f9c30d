-- begins with star.cte
,
ids AS (SELECT unnest(['C1999000007', 'M1999000003']) AS id),
legs AS (
  SELECT i.id AS account_id, 'out' AS direction, f.nameDest AS counterparty, f.step, f.date, f.type, f.amount
  FROM fact f JOIN ids i ON f.nameOrig = i.id
  UNION ALL
  SELECT i.id, 'in', f.nameOrig, f.step, f.date, f.type, f.amount FROM fact f JOIN ids i ON f.nameDest = i.id
)
SELECT l.account_id, l.direction, l.counterparty, l.step, l.date, l.type, l.amount, a.risk_score AS counterparty_risk
FROM legs l LEFT JOIN da a ON a.account_id = l.counterparty

-- begins with star.cte
SELECT p.tx_id, p.step, p.nameOrig, p.nameDest, p.type, CASE WHEN isnan(p.amount) THEN NULL ELSE p.amount END AS amount, a.risk_score
FROM (SELECT DISTINCT ON (tx_id) * FROM payments) p JOIN da a ON a.account_id = p.nameOrig WHERE a.risk_score > 10

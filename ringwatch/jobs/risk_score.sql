-- begins with scored.cte
SELECT account_id, risk_score FROM scored

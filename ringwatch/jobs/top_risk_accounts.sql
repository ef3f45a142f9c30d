-- begins with star.cte
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, account_id) AS INTEGER) AS rank, account_id, risk_score FROM da ORDER BY risk_score DESC, account_id LIMIT 10

-- begins with star.cte
SELECT count(DISTINCT account_id) AS value FROM da WHERE risk_score > 0

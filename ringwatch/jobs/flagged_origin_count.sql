-- begins with star.cte
SELECT count(*) AS value FROM fact f WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)

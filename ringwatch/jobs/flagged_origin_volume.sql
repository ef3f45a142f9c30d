-- begins with star.cte
SELECT CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS value FROM fact f WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)

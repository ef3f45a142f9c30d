-- begins with star.cte
SELECT CAST(count(*) FILTER (WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)) AS DOUBLE) / NULLIF(count(*), 0) AS value FROM fact f

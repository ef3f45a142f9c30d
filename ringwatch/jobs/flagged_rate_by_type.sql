-- begins with star.cte
SELECT t.type_name, count(f.step) AS total_transactions, count(f.step) FILTER (WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)) AS flagged_origin_count,
       CAST(count(f.step) FILTER (WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)) AS DOUBLE) / NULLIF(count(f.step), 0) AS flagged_origin_rate
FROM dimtype t LEFT JOIN fact f ON f.type = t.type_name GROUP BY t.type_name

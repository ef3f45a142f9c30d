-- begins with star.cte
SELECT f.date, f.type, CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)), 0) AS DOUBLE) AS flagged_volume,
       count(*) FILTER (WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)) AS flagged_count
FROM fact f GROUP BY f.date, f.type

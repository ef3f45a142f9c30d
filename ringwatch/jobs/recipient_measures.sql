-- begins with star.cte
SELECT count(*) FILTER (WHERE f.nameDest IN (SELECT account_id FROM da WHERE risk_score > 0)) AS flagged_dest_count,
       CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE f.nameDest IN (SELECT account_id FROM da WHERE risk_score > 0)), 0) AS DOUBLE) AS flagged_dest_volume,
       CAST(count(*) FILTER (WHERE f.nameDest IN (SELECT account_id FROM da WHERE risk_score > 0)) AS DOUBLE) / NULLIF(count(*), 0) AS flagged_dest_rate
FROM fact f

-- begins with star.cte
SELECT (SELECT count(*) FROM fact f WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score BETWEEN 10 AND 30)) AS total_transactions,
       (SELECT CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) FROM fact f WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score BETWEEN 10 AND 30)) AS total_amount,
       (SELECT count(DISTINCT account_id) FROM da WHERE risk_score BETWEEN 10 AND 30) AS total_accounts,
       (SELECT count(DISTINCT account_id) FROM da WHERE risk_score > 0) AS flagged_accounts,
       (SELECT count(DISTINCT account_id) FROM da WHERE risk_score > 10) AS high_risk_accounts,
       (SELECT count(DISTINCT community_id) FROM da WHERE risk_score BETWEEN 10 AND 30 AND dense_community_flag = 1 AND community_id <> '') AS rings_detected,
       (SELECT CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) FROM fact f WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)) AS flagged_origin_volume,
       (SELECT count(*) FROM fact f WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score > 0)) / NULLIF((SELECT CAST(count(*) AS DOUBLE) FROM fact f WHERE f.nameOrig IN (SELECT account_id FROM da WHERE risk_score BETWEEN 10 AND 30)), 0) AS flagged_origin_rate

-- begins with star.cte
SELECT f.step, f.nameOrig, f.nameDest, f.type, f.amount, f.date, d.datetime, d.hour, d.day_of_week, t.type_key,
       a.community_id AS orig_community, a.risk_score AS orig_risk_score, a.dense_community_flag AS orig_dense_flag
FROM fact f LEFT JOIN dimdate d ON d.date_key = f.step LEFT JOIN dimtype t ON t.type_name = f.type
LEFT JOIN da a ON a.account_id = f.nameOrig

-- begins with star.cte
SELECT community_id, count(*) AS accounts, count(*) FILTER (WHERE risk_score > 0) AS flagged,
       CAST(max(dense_community_flag) AS INTEGER) AS dense, max(risk_score) AS top_score, avg(risk_score) AS mean_score
FROM da WHERE community_id <> '' GROUP BY community_id

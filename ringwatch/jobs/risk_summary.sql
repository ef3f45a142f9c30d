-- begins with scored.cte
SELECT count(*) FILTER (WHERE risk_score > 0) AS above_0, count(*) FILTER (WHERE risk_score > 10) AS above_10,
       COALESCE(max(risk_score), 0.0) AS top_score,
       count(*) FILTER (WHERE risk_score = (SELECT max(risk_score) FROM scored)) AS at_top
FROM scored

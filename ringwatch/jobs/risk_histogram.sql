-- begins with star.cte
SELECT CAST(floor(risk_score / 10) * 10 AS DOUBLE) AS bin_start, count(*) AS accounts FROM da GROUP BY 1

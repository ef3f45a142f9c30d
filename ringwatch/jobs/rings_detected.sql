-- begins with star.cte
SELECT count(DISTINCT community_id) AS value FROM da WHERE dense_community_flag = 1 AND community_id <> ''

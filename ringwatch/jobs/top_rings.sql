-- begins with star.cte
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, community_id) AS INTEGER) AS rank, community_id, total_amount, tx_count
FROM (
  SELECT a.community_id, CAST(sum(CAST(f.amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount, count(*) AS tx_count
  FROM fact f JOIN da a ON a.account_id = f.nameOrig WHERE a.dense_community_flag = 1 GROUP BY a.community_id
) ORDER BY total_amount DESC, community_id LIMIT 10

-- begins with graph.cte
SELECT step, nameOrig AS account_id, count(*) AS tx_count, count(DISTINCT nameDest) AS recipients
FROM g WHERE step IS NOT NULL GROUP BY step, nameOrig
ORDER BY tx_count DESC, recipients DESC, step, account_id LIMIT 500

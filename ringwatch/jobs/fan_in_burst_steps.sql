-- begins with graph.cte
,
fanin_counts AS (
  SELECT step, nameDest AS account_id, count(DISTINCT nameOrig) AS stepcounter
  FROM g WHERE step IS NOT NULL GROUP BY step, nameDest
),
fan_in AS (SELECT DISTINCT account_id FROM fanin_counts WHERE stepcounter > 22)
SELECT step, count(*) AS flagged_recipients, max(stepcounter) AS max_senders FROM fanin_counts WHERE stepcounter > 22 GROUP BY step

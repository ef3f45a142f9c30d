-- begins with graph.cte
,
acc AS (SELECT id AS account_id, community_id FROM accounts),
outdeg AS (
  SELECT a.account_id, CAST(COALESCE(c.n, 0) AS INTEGER) AS outdegree
  FROM acc a LEFT JOIN (SELECT nameOrig, count(*) AS n FROM g GROUP BY nameOrig) c ON c.nameOrig = a.account_id
),
indeg AS (
  SELECT a.account_id, CAST(COALESCE(c.n, 0) AS INTEGER) AS indegree
  FROM acc a LEFT JOIN (SELECT nameDest, count(*) AS n FROM g GROUP BY nameDest) c ON c.nameDest = a.account_id
)
SELECT account_id, indegree FROM indeg

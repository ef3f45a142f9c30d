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
),
hist AS (SELECT outdegree AS v, count(*) AS k FROM outdeg GROUP BY outdegree),
cum AS (SELECT v, k, sum(k) OVER (ORDER BY v ROWS UNBOUNDED PRECEDING) AS c, sum(k) OVER () AS n FROM hist),
dist AS (
  SELECT CAST(min(v) AS INTEGER) AS min_degree, sum(v * k) / sum(k) AS mean_degree, CAST(max(v) AS INTEGER) AS max_degree,
         CAST(min(CASE WHEN c >= ceil(0.5 * n) THEN v END) AS INTEGER) AS p50,
         CAST(min(CASE WHEN c >= ceil(0.75 * n) THEN v END) AS INTEGER) AS p75,
         CAST(min(CASE WHEN c >= ceil(0.9 * n) THEN v END) AS INTEGER) AS p90,
         CAST(min(CASE WHEN c >= ceil(0.95 * n) THEN v END) AS INTEGER) AS p95,
         CAST(min(CASE WHEN c >= ceil(0.99 * n) THEN v END) AS INTEGER) AS p99,
         CAST(min(CASE WHEN c >= ceil(0.999 * n) THEN v END) AS INTEGER) AS p999
  FROM cum
)
SELECT * FROM dist

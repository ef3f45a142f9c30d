-- begins with graph.cte
,
e AS (SELECT DISTINCT nameOrig AS src, nameDest AS dst FROM g),
r2 AS (SELECT src, dst FROM e UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src),
r4 AS (SELECT src, dst FROM r2 UNION SELECT a.src, b.dst FROM r2 a JOIN r2 b ON a.dst = b.src),
cyc AS (SELECT DISTINCT a.src AS account_id FROM r4 a JOIN r4 b ON a.dst = b.src AND b.dst = a.src)
SELECT account_id FROM cyc

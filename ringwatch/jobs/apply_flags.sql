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
fanin_counts AS (
  SELECT step, nameDest AS account_id, count(DISTINCT nameOrig) AS stepcounter
  FROM g WHERE step IS NOT NULL GROUP BY step, nameDest
),
fan_in AS (SELECT DISTINCT account_id FROM fanin_counts WHERE stepcounter > 22),
drain_p AS (
  SELECT t1.nameOrig AS orig_id, t1.nameDest AS account_id, t2.nameDest AS dest_id,
         t1.tx_id AS in_tx_id, t2.tx_id AS out_tx_id, t1.step AS in_step, t2.step AS out_step,
         t1.amount AS in_amount, t2.newbalanceOrig AS balance_after
  FROM g t1 JOIN g t2 ON t1.nameDest = t2.nameOrig
  WHERE t2.step - t1.step > 0 AND t2.step - t1.step <= 2 AND t2.newbalanceOrig < t1.amount * CAST(0.1 AS DOUBLE)
),
drain AS (SELECT DISTINCT account_id FROM drain_p),
tc_p AS (
  SELECT t1.nameOrig AS orig_id, t1.nameDest AS mid_id, t2.nameDest AS dest_id,
         t1.tx_id AS t1_tx_id, t2.tx_id AS t2_tx_id, t1.step AS t1_step, t2.step AS t2_step,
         t1.amount AS t1_amount, t2.amount AS t2_amount
  FROM g t1 JOIN g t2 ON t1.nameDest = t2.nameOrig
  WHERE t1.type = 'TRANSFER' AND t2.type = 'CASH_OUT' AND t2.step - t1.step > 0 AND t2.step - t1.step <= 4
    AND t1.amount <> 0 AND abs(t1.amount - t2.amount) / t1.amount < 0.5
),
tc AS (SELECT orig_id AS account_id FROM tc_p UNION SELECT mid_id FROM tc_p UNION SELECT dest_id FROM tc_p),
ew AS (
  SELECT x.nameOrig, x.nameDest, x.amount, ao.community_id AS oc, ad.community_id AS dc
  FROM g x JOIN acc ao ON ao.account_id = x.nameOrig JOIN acc ad ON ad.account_id = x.nameDest
),
flows AS (
  SELECT oc AS community_id, count(DISTINCT nameOrig) AS members,
         CAST(COALESCE(sum(CASE WHEN dc = oc THEN CAST(amount AS DECIMAL(38,2)) END), 0) AS DOUBLE) AS intotal,
         CAST(COALESCE(sum(CASE WHEN dc <> oc THEN CAST(amount AS DECIMAL(38,2)) END), 0) AS DOUBLE) AS outtotal
  FROM ew WHERE oc IS NOT NULL GROUP BY oc
),
qual AS (
  SELECT community_id, members, intotal, outtotal, round(intotal / (outtotal + 1), 4) AS inoutratio
  FROM flows WHERE intotal > 0 AND members BETWEEN 3 AND 15
),
dense AS (SELECT account_id FROM acc WHERE community_id IN (SELECT community_id FROM qual WHERE inoutratio >= 95000000)),
e AS (SELECT DISTINCT nameOrig AS src, nameDest AS dst FROM g),
r2 AS (SELECT src, dst FROM e UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src),
r4 AS (SELECT src, dst FROM r2 UNION SELECT a.src, b.dst FROM r2 a JOIN r2 b ON a.dst = b.src),
cyc AS (SELECT DISTINCT a.src AS account_id FROM r4 a JOIN r4 b ON a.dst = b.src AND b.dst = a.src),
fp AS (
  SELECT a.account_id, a.community_id, 0 AS fan_out_flag,
         CASE WHEN a.account_id IN (SELECT account_id FROM fan_in) THEN 1 ELSE 0 END AS fan_in_flag,
         CASE WHEN a.account_id IN (SELECT account_id FROM drain) THEN 1 ELSE 0 END AS drain_flag,
         CASE WHEN a.account_id IN (SELECT account_id FROM tc) THEN 1 ELSE 0 END AS transfer_cashout_flag,
         CASE WHEN a.account_id IN (SELECT account_id FROM dense) THEN 1 ELSE 0 END AS dense_community_flag,
         CASE WHEN a.account_id IN (SELECT account_id FROM cyc) THEN 1 ELSE 0 END AS cycles_flag,
         0 AS association_flag, 0 AS ringtoring_flag
  FROM acc a
)
SELECT account_id, community_id, fan_out_flag, fan_in_flag, drain_flag, transfer_cashout_flag, dense_community_flag, cycles_flag, association_flag, ringtoring_flag FROM fp

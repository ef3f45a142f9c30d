WITH g0 AS (
  SELECT tx_id, nameOrig, nameDest, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest, CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest
  FROM (SELECT DISTINCT ON (tx_id) * FROM payments) p
  WHERE nameOrig IN (SELECT id FROM accounts) AND nameDest IN (SELECT id FROM accounts)
),
pc AS (
  SELECT cursor, extracted_at, nameOrig, nameDest, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         count(*) OVER (PARTITION BY cursor) AS copies
  FROM payment_pages
  QUALIFY row_number() OVER (PARTITION BY cursor ORDER BY extracted_at) = 1
),
typed AS (
  SELECT cursor, extracted_at, COALESCE(nameOrig, '') AS nameOrig, COALESCE(nameDest, '') AS nameDest,
         COALESCE(CASE WHEN regexp_full_match(trim(step), '[+-]?[0-9]+') THEN TRY_CAST(trim(step) AS INTEGER) END, 0) AS step, COALESCE(type, '') AS type,
         COALESCE(CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(trim(amount) AS DOUBLE) END, 0.0) AS amount, CASE WHEN regexp_full_match(trim(oldbalanceOrg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(oldbalanceOrg) AS DOUBLE)) THEN TRY_CAST(trim(oldbalanceOrg) AS DOUBLE) END AS oldbalanceOrg, CASE WHEN regexp_full_match(trim(newbalanceOrig), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(newbalanceOrig) AS DOUBLE)) THEN TRY_CAST(trim(newbalanceOrig) AS DOUBLE) END AS newbalanceOrig, CASE WHEN regexp_full_match(trim(oldbalanceDest), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(oldbalanceDest) AS DOUBLE)) THEN TRY_CAST(trim(oldbalanceDest) AS DOUBLE) END AS oldbalanceDest, CASE WHEN regexp_full_match(trim(newbalanceDest), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(newbalanceDest) AS DOUBLE)) THEN TRY_CAST(trim(newbalanceDest) AS DOUBLE) END AS newbalanceDest
  FROM pc
),
g AS (
  SELECT tx_id, nameOrig, nameDest, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM g0
  UNION ALL
  SELECT hash(cursor), nameOrig, nameDest, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM typed
  WHERE nameOrig IN (SELECT id FROM accounts) AND nameDest IN (SELECT id FROM accounts)
),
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
),
seeds AS (
  SELECT account_id FROM fp WHERE fan_in_flag + drain_flag + transfer_cashout_flag + dense_community_flag > 0
),
assoc AS (
  SELECT x.nameOrig AS account_id, count(DISTINCT x.nameDest) AS bad_neighbors
  FROM g x
  WHERE x.nameDest IN (SELECT account_id FROM seeds) AND x.nameOrig NOT IN (SELECT account_id FROM seeds)
  GROUP BY x.nameOrig HAVING count(DISTINCT x.nameDest) >= 1
),
densefp AS (SELECT account_id, community_id FROM fp WHERE dense_community_flag = 1),
r2r AS (
  SELECT x.nameOrig, x.nameDest, x.amount, o.community_id AS orig_community, d.community_id AS dest_community
  FROM g x JOIN densefp o ON o.account_id = x.nameOrig JOIN densefp d ON d.account_id = x.nameDest
  WHERE o.community_id <> d.community_id
),
r2r_ids AS (SELECT nameOrig AS account_id FROM r2r UNION SELECT nameDest FROM r2r),
sc0 AS (
  SELECT fp.account_id, fp.community_id, i.indegree, o.outdegree,
         fp.fan_out_flag, fp.fan_in_flag, fp.drain_flag, fp.transfer_cashout_flag, fp.dense_community_flag, fp.cycles_flag,
         CASE WHEN fp.account_id IN (SELECT account_id FROM assoc) THEN 1 ELSE 0 END AS association_flag,
         CASE WHEN fp.account_id IN (SELECT account_id FROM r2r_ids) THEN 1 ELSE 0 END AS ringtoring_flag
  FROM fp JOIN indeg i ON i.account_id = fp.account_id JOIN outdeg o ON o.account_id = fp.account_id
),
scored AS (SELECT s.*, CAST(s.fan_out_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'fan_out_flag'), 0) + s.fan_in_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'fan_in_flag'), 0) + s.drain_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'drain_flag'), 0) + s.transfer_cashout_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'transfer_cashout_flag'), 0) + s.dense_community_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'dense_community_flag'), 0) + s.cycles_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'cycles_flag'), 0) + s.association_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'association_flag'), 0) + s.ringtoring_flag * COALESCE((SELECT max(weight) FROM signal_weights WHERE flag_column = 'ringtoring_flag'), 0) AS DOUBLE) AS risk_score FROM sc0 s)
SELECT account_id, community_id, indegree, outdegree, fan_out_flag, fan_in_flag, drain_flag, transfer_cashout_flag, dense_community_flag, cycles_flag, association_flag, ringtoring_flag, risk_score FROM scored

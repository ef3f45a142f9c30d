-- begins with graph.cte
,
acc AS (SELECT id AS account_id, community_id FROM accounts),
ew AS (
  SELECT x.nameOrig, x.nameDest, x.amount, x.step, ao.community_id AS oc, ad.community_id AS dc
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
rings AS (SELECT community_id FROM qual WHERE inoutratio >= 95000000),
wk AS (
  SELECT oc AS community_id, nameOrig, dc, amount,
         CAST(date_trunc('week', TIMESTAMP '2026-03-01 00:00:00' + to_hours(CAST(step - 1 AS BIGINT))) AS DATE) AS week_start
  FROM ew WHERE oc IN (SELECT community_id FROM rings) AND dc IS NOT NULL
),
weekly AS (
  SELECT community_id, week_start, count(DISTINCT nameOrig) AS senders,
         CAST(COALESCE(sum(CASE WHEN dc = community_id THEN CAST(amount AS DECIMAL(38,2)) END), 0) AS DOUBLE) AS intotal,
         CAST(COALESCE(sum(CASE WHEN dc <> community_id THEN CAST(amount AS DECIMAL(38,2)) END), 0) AS DOUBLE) AS outtotal
  FROM wk GROUP BY community_id, week_start
)
SELECT community_id, week_start, senders, intotal, outtotal, round(intotal / (outtotal + 1), 4) AS inoutratio
FROM weekly ORDER BY community_id, week_start

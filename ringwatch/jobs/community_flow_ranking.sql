-- begins with graph.cte
,
acc AS (SELECT id AS account_id, community_id FROM accounts),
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
dense AS (SELECT account_id FROM acc WHERE community_id IN (SELECT community_id FROM qual WHERE inoutratio >= 95000000))
SELECT community_id, members, intotal, outtotal, inoutratio FROM qual ORDER BY inoutratio DESC, intotal DESC, community_id LIMIT 500

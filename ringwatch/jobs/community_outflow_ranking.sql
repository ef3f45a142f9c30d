-- begins with graph.cte
,
acc AS (SELECT id AS account_id, community_id FROM accounts),
ew AS (
  SELECT x.nameOrig, x.nameDest, x.amount, ao.community_id AS oc, ad.community_id AS dc
  FROM g x JOIN acc ao ON ao.account_id = x.nameOrig JOIN acc ad ON ad.account_id = x.nameDest
)
SELECT oc AS community, CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS total, count(*) + 1 AS members,
       CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) / count(*) + 1 AS outratio
FROM ew WHERE oc IS NOT NULL AND dc IS NOT NULL AND oc <> dc GROUP BY oc
ORDER BY outratio DESC, total DESC, members DESC, community LIMIT 500

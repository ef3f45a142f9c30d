-- begins with star.cte
,
f AS (
  SELECT CAST(x.date AS VARCHAR) AS date, x.type, CAST(x.amount AS DECIMAL(38,2)) AS amount, a.risk_score, a.community_id
  FROM fact x JOIN da a ON a.account_id = x.nameOrig
),
choice AS (
  SELECT DISTINCT 'date' AS slicer, CAST(date AS VARCHAR) AS value FROM dimdate
  UNION ALL SELECT 'type_name', type_name FROM dimtype
  UNION ALL SELECT DISTINCT 'risk_score', CAST(CAST(risk_score AS BIGINT) AS VARCHAR) FROM da
  UNION ALL SELECT DISTINCT 'community_id', community_id FROM da WHERE community_id <> ''
),
facts AS (
  SELECT slicer, value, count(*) AS n, sum(amount) AS amount,
         count(*) FILTER (WHERE risk_score > 0) AS flagged_n, sum(amount) FILTER (WHERE risk_score > 0) AS flagged_amount
  FROM (
    SELECT 'date' AS slicer, date AS value, amount, risk_score FROM f
    UNION ALL SELECT 'type_name', type, amount, risk_score FROM f
    UNION ALL SELECT 'risk_score', CAST(CAST(risk_score AS BIGINT) AS VARCHAR), amount, risk_score FROM f
    UNION ALL SELECT 'community_id', community_id, amount, risk_score FROM f
    UNION ALL SELECT 'all', '', amount, risk_score FROM f
  ) GROUP BY slicer, value
),
people AS (
  SELECT slicer, value, count(*) AS n, count(*) FILTER (WHERE risk_score > 0) AS flagged, count(*) FILTER (WHERE risk_score > 10) AS high,
         count(DISTINCT community_id) FILTER (WHERE dense_community_flag = 1 AND community_id <> '') AS rings
  FROM (
    SELECT 'risk_score' AS slicer, CAST(CAST(risk_score AS BIGINT) AS VARCHAR) AS value, * FROM da
    UNION ALL SELECT 'community_id', community_id, * FROM da
    UNION ALL SELECT 'all', '', * FROM da
  ) GROUP BY slicer, value
),
shown AS (
  SELECT c.slicer, c.value, COALESCE(x.n, 0) AS total_transactions, CAST(COALESCE(x.amount, 0) AS DOUBLE) AS total_amount,
         CASE WHEN c.slicer IN ('date', 'type_name') THEN w.n ELSE p.n END AS total_accounts,
         CASE WHEN c.slicer = 'community_id' THEN p.flagged ELSE w.flagged END AS flagged_accounts,
         CASE WHEN c.slicer = 'community_id' THEN p.high ELSE w.high END AS high_risk_accounts,
         CASE WHEN c.slicer IN ('date', 'type_name') THEN w.rings ELSE p.rings END AS rings_detected,
         COALESCE(CASE WHEN c.slicer = 'risk_score' THEN a.flagged_n ELSE x.flagged_n END, 0) AS flagged_origin_count,
         CAST(COALESCE(CASE WHEN c.slicer = 'risk_score' THEN a.flagged_amount ELSE x.flagged_amount END, 0) AS DOUBLE) AS flagged_origin_volume
  FROM choice c
  LEFT JOIN facts x ON x.slicer = c.slicer AND x.value = c.value
  LEFT JOIN people p ON p.slicer = c.slicer AND p.value = c.value
  LEFT JOIN facts a ON a.slicer = 'all'
  LEFT JOIN people w ON w.slicer = 'all'
)
SELECT *, CASE WHEN total_transactions > 0 THEN flagged_origin_count / CAST(total_transactions AS DOUBLE) END AS flagged_origin_rate FROM shown

-- begins with graph.cte
,
conf AS (
  SELECT tx_id, COALESCE(nameOrig, '') AS nameOrig, COALESCE(nameDest, '') AS nameDest, COALESCE(step, 0) AS step,
         COALESCE(type, '') AS type, COALESCE(amount, 0.0) AS amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
  FROM g
),
dimdate AS (
  SELECT CAST(k AS INTEGER) AS date_key, strftime(ts, '%Y-%m-%d %H:00:00') AS datetime, CAST(ts AS DATE) AS date,
         CAST(hour(ts) AS INTEGER) AS hour, dayname(ts) AS day_of_week
  FROM (
    SELECT k, TIMESTAMP '2026-03-01 00:00:00' + to_hours(CAST(k - 1 AS BIGINT)) AS ts
    FROM (SELECT unnest(generate_series(1, m)) AS k FROM (SELECT max(step) AS m FROM conf) WHERE m >= 1)
  )
),
dimtype AS (
  SELECT CAST(row_number() OVER (ORDER BY type_name) AS INTEGER) AS type_key, type_name
  FROM (SELECT DISTINCT type AS type_name FROM conf WHERE type <> '')
),
fact AS (
  SELECT c.step, c.nameOrig, c.nameDest, c.type, c.amount, c.oldbalanceOrg, c.newbalanceOrig, c.oldbalanceDest, c.newbalanceDest, d.date
  FROM conf c JOIN dimdate d ON d.date_key = c.step
)
SELECT d.day_of_week, d.hour, count(f.step) AS tx_count, CAST(COALESCE(sum(CAST(f.amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_amount
FROM dimdate d LEFT JOIN fact f ON f.step = d.date_key GROUP BY d.day_of_week, d.hour

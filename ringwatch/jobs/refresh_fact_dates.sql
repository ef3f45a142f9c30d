WITH fact AS (
  SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_hours(CAST(step - 1 AS BIGINT)) AS DATE) AS date,
         loaded_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00' AS new
  FROM (SELECT DISTINCT ON (tx_id) * FROM payments)
  WHERE nameOrig IN (SELECT id FROM accounts) AND nameDest IN (SELECT id FROM accounts) AND step >= 1
)
SELECT date, count(*) FILTER (WHERE NOT new) AS rows_before, count(*) FILTER (WHERE new) AS rows_added, count(*) AS rows_after
FROM fact GROUP BY date HAVING count(*) FILTER (WHERE new) > 0

WITH p AS (
  SELECT DISTINCT ON (tx_id) tx_id, step, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_hours(CAST(step + 24 AS BIGINT)) AS on_time
  FROM payments WHERE step >= 1
)
SELECT step, count(*) FILTER (WHERE on_time) AS tx_count,
       CAST(COALESCE(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE on_time), 0) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM p GROUP BY step

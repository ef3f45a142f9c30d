WITH p AS (SELECT DISTINCT ON (tx_id) * FROM payments WHERE step >= 1),
d AS (
  SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_hours(CAST(step - 1 AS BIGINT)) AS DATE) AS date,
         (epoch_us(loaded_at) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_hours(CAST(step AS BIGINT)))) / 3600000000.0 AS delay
  FROM p
)
SELECT date, count(*) AS "rows", count(*) FILTER (WHERE delay > 1) AS late_1h, count(*) FILTER (WHERE delay > 24) AS late_24h,
       count(*) FILTER (WHERE delay > 72) AS late_72h, max(delay) AS max_delay_hours
FROM d GROUP BY date

-- begins with graph.cte
,
fanin_counts AS (
  SELECT step, nameDest AS account_id, count(DISTINCT nameOrig) AS stepcounter
  FROM g WHERE step IS NOT NULL GROUP BY step, nameDest
),
fan_in AS (SELECT DISTINCT account_id FROM fanin_counts WHERE stepcounter > 22),
h AS (SELECT stepcounter AS value, count(*) AS k FROM fanin_counts GROUP BY stepcounter),
r AS (
  SELECT value, lead(value) OVER (ORDER BY value DESC) AS next_lower,
         sum(k) OVER (ORDER BY value DESC ROWS UNBOUNDED PRECEDING) AS at_or_above
  FROM h
)
SELECT value, next_lower, value - next_lower AS gap, CAST(at_or_above AS BIGINT) AS rows_at_or_above
FROM r ORDER BY value DESC LIMIT 500

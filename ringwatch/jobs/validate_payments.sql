WITH per_id AS (
  SELECT tx_id, count(*) AS copies, any_value(nameOrig) AS nameOrig, any_value(nameDest) AS nameDest, any_value(step) AS step,
         any_value(type) AS type, any_value(amount) AS amount
  FROM payments GROUP BY tx_id
),
m AS (
  SELECT sum(copies - 1) AS repeated_row,
         count(*) FILTER (WHERE step IS NULL) AS step_missing,
         count(*) FILTER (WHERE step < 1) AS step_below_1,
         count(*) FILTER (WHERE type IS NULL OR type = '') AS type_missing,
         count(*) FILTER (WHERE type <> '' AND type NOT IN ('TRANSFER', 'CASH_OUT', 'CASH_IN', 'PAYMENT', 'DEBIT')) AS type_other,
         count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS amount_missing,
         count(*) FILTER (WHERE amount = 0) AS amount_zero,
         count(*) FILTER (WHERE amount < 0) AS amount_negative,
         count(*) FILTER (WHERE nameOrig = nameDest) AS self_payment,
         count(*) FILTER (WHERE nameOrig NOT IN (SELECT id FROM accounts)) AS unknown_sender,
         count(*) FILTER (WHERE nameDest NOT IN (SELECT id FROM accounts)) AS unknown_recipient
  FROM per_id
)
SELECT problem, CAST(COALESCE("rows", 0) AS BIGINT) AS "rows" FROM (UNPIVOT m ON repeated_row, step_missing, step_below_1, type_missing,
  type_other, amount_missing, amount_zero, amount_negative, self_payment, unknown_sender, unknown_recipient INTO NAME problem VALUE "rows")

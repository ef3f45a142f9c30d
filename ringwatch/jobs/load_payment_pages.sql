WITH pc AS (
  SELECT cursor, extracted_at, nameOrig, nameDest, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         count(*) OVER (PARTITION BY cursor) AS copies
  FROM payment_pages
  QUALIFY row_number() OVER (PARTITION BY cursor ORDER BY extracted_at) = 1
),
typed AS (
  SELECT cursor, extracted_at, COALESCE(nameOrig, '') AS nameOrig, COALESCE(nameDest, '') AS nameDest,
         COALESCE(CASE WHEN regexp_full_match(trim(step), '[+-]?[0-9]+') THEN TRY_CAST(trim(step) AS INTEGER) END, 0) AS step, COALESCE(type, '') AS type,
         COALESCE(CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(trim(amount) AS DOUBLE) END, 0.0) AS amount, CASE WHEN regexp_full_match(trim(oldbalanceOrg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(oldbalanceOrg) AS DOUBLE)) THEN TRY_CAST(trim(oldbalanceOrg) AS DOUBLE) END AS oldbalanceOrg, CASE WHEN regexp_full_match(trim(newbalanceOrig), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(newbalanceOrig) AS DOUBLE)) THEN TRY_CAST(trim(newbalanceOrig) AS DOUBLE) END AS newbalanceOrig, CASE WHEN regexp_full_match(trim(oldbalanceDest), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(oldbalanceDest) AS DOUBLE)) THEN TRY_CAST(trim(oldbalanceDest) AS DOUBLE) END AS oldbalanceDest, CASE WHEN regexp_full_match(trim(newbalanceDest), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(newbalanceDest) AS DOUBLE)) THEN TRY_CAST(trim(newbalanceDest) AS DOUBLE) END AS newbalanceDest
  FROM pc
)
SELECT cursor, extracted_at, nameOrig, nameDest, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM typed

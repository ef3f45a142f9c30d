-- begins with graph.cte
,
nb AS (SELECT DISTINCT a, b FROM (SELECT nameOrig AS a, nameDest AS b FROM g WHERE nameOrig <> nameDest UNION ALL SELECT nameDest, nameOrig FROM g WHERE nameOrig <> nameDest)),
l0 AS (SELECT id AS account_id, id AS label FROM accounts),
l1 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l0 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l0
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l2 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l1 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l1
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l3 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l2 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l2
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l4 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l3 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l3
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l5 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l4 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l4
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l6 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l5 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l5
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l7 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l6 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l6
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l8 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l7 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l7
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l9 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l8 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l8
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
),
l10 AS (
  SELECT account_id, label FROM (
    SELECT account_id, label, count(*) AS votes FROM (
      SELECT nb.a AS account_id, l.label FROM nb JOIN l9 l ON l.account_id = nb.b
      UNION ALL SELECT account_id, label FROM l9
    ) GROUP BY account_id, label
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY votes DESC, label) = 1
)
SELECT account_id, label AS community_id FROM l10

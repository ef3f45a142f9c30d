-- begins with scored.cte
,
hit AS (
  SELECT 'fan_in' AS signal, concat('f', x.nameDest, ' ', x.step) AS hit, x.tx_id
  FROM g x JOIN fanin_counts c ON c.account_id = x.nameDest AND c.step = x.step WHERE c.stepcounter > 22
  UNION ALL SELECT 'drain', concat('d', in_tx_id, ' ', out_tx_id), unnest([in_tx_id, out_tx_id]) FROM drain_p
  UNION ALL SELECT 'transfer_cashout', concat('t', t1_tx_id, ' ', t2_tx_id), unnest([t1_tx_id, t2_tx_id]) FROM tc_p
  UNION ALL SELECT 'dense_community', concat('c', o.community_id), x.tx_id
  FROM g x JOIN densefp o ON o.account_id = x.nameOrig JOIN densefp d ON d.account_id = x.nameDest AND d.community_id = o.community_id
),
touching AS (SELECT DISTINCT a.hit AS one, b.hit AS other FROM hit a JOIN hit b ON b.tx_id = a.tx_id),
named AS (
  SELECT r.one AS hit, min(h.tx_id) AS case_id
  FROM (
    WITH RECURSIVE reach AS (
      SELECT one, other FROM touching
      UNION
      SELECT r.one, t.other FROM reach r JOIN touching t ON t.one = r.other
    )
    SELECT * FROM reach
  ) r JOIN hit h ON h.hit = r.other
  GROUP BY r.one
),
member AS (SELECT DISTINCT n.case_id, h.tx_id, h.signal FROM hit h JOIN named n ON n.hit = h.hit),
paid AS (SELECT m.case_id, x.* FROM (SELECT DISTINCT case_id, tx_id FROM member) m JOIN g x ON x.tx_id = m.tx_id)
SELECT p.case_id, count(*) AS payments, max(a.accounts) AS accounts,
       CAST(COALESCE(sum(CAST(p.amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS amount,
       min(p.step) AS first_step, max(p.step) AS last_step, max(s.signals) AS signals
FROM paid p
JOIN (
  SELECT case_id, count(DISTINCT id) AS accounts
  FROM (SELECT case_id, unnest([nameOrig, nameDest]) AS id FROM paid) GROUP BY case_id
) a ON a.case_id = p.case_id
JOIN (SELECT case_id, list_sort(list(DISTINCT signal)) AS signals FROM member GROUP BY case_id) s ON s.case_id = p.case_id
GROUP BY p.case_id

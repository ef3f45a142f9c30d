-- begins with graph.cte
,
acc AS (SELECT id AS account_id, community_id FROM accounts)
SELECT x.tx_id, x.nameOrig, x.nameDest, x.step, x.type, x.amount, ao.community_id AS orig_community, ad.community_id AS dest_community
FROM g x LEFT JOIN acc ao ON ao.account_id = x.nameOrig LEFT JOIN acc ad ON ad.account_id = x.nameDest

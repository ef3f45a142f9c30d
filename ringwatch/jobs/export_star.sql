-- begins with star.cte
SELECT 'dim_account' AS "table", count(*) AS "rows" FROM da
UNION ALL SELECT 'dim_transaction_type', count(*) FROM dimtype
UNION ALL SELECT 'dim_date', count(*) FROM dimdate
UNION ALL SELECT 'fact_transactions', count(*) FROM fact

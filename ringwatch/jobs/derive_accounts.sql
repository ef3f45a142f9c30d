SELECT account_id FROM (SELECT nameOrig AS account_id FROM payments UNION SELECT nameDest FROM payments) WHERE account_id IS NOT NULL

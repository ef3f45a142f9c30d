SELECT id AS account_id, CAST(community_id AS VARCHAR) AS community_id, CAST(NULL AS INTEGER) AS indegree, CAST(NULL AS INTEGER) AS outdegree, 0 AS fan_out_flag, 0 AS fan_in_flag, 0 AS drain_flag, 0 AS transfer_cashout_flag, 0 AS dense_community_flag, 0 AS cycles_flag, 0 AS association_flag, 0 AS ringtoring_flag, 0.0 AS risk_score FROM accounts

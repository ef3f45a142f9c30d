-- begins with star.cte
SELECT account_id, risk_score, community_id, indegree, outdegree, fan_out_flag, fan_in_flag, drain_flag, transfer_cashout_flag, dense_community_flag, cycles_flag, association_flag, ringtoring_flag FROM da ORDER BY risk_score DESC, account_id

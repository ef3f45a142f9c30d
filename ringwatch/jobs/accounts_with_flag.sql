-- begins with star.cte
SELECT account_id, community_id, indegree, outdegree, fan_out_flag, fan_in_flag, drain_flag, transfer_cashout_flag, dense_community_flag, cycles_flag, association_flag, ringtoring_flag, risk_score FROM da WHERE drain_flag = 1

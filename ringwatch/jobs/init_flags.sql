SELECT id AS account_id, community_id, 0 AS fan_out_flag, 0 AS fan_in_flag, 0 AS drain_flag, 0 AS transfer_cashout_flag, 0 AS dense_community_flag, 0 AS cycles_flag, 0 AS association_flag, 0 AS ringtoring_flag FROM accounts

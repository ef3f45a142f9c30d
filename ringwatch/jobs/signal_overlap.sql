-- begins with star.cte
,
ov AS (SELECT count(*) FILTER (WHERE fan_out_flag = 1 AND fan_out_flag = 1) AS fan_out_flag__fan_out_flag, count(*) FILTER (WHERE fan_out_flag = 1 AND fan_in_flag = 1) AS fan_out_flag__fan_in_flag, count(*) FILTER (WHERE fan_out_flag = 1 AND drain_flag = 1) AS fan_out_flag__drain_flag, count(*) FILTER (WHERE fan_out_flag = 1 AND transfer_cashout_flag = 1) AS fan_out_flag__transfer_cashout_flag, count(*) FILTER (WHERE fan_out_flag = 1 AND dense_community_flag = 1) AS fan_out_flag__dense_community_flag, count(*) FILTER (WHERE fan_out_flag = 1 AND cycles_flag = 1) AS fan_out_flag__cycles_flag, count(*) FILTER (WHERE fan_out_flag = 1 AND association_flag = 1) AS fan_out_flag__association_flag, count(*) FILTER (WHERE fan_out_flag = 1 AND ringtoring_flag = 1) AS fan_out_flag__ringtoring_flag, count(*) FILTER (WHERE fan_in_flag = 1 AND fan_in_flag = 1) AS fan_in_flag__fan_in_flag, count(*) FILTER (WHERE fan_in_flag = 1 AND drain_flag = 1) AS fan_in_flag__drain_flag, count(*) FILTER (WHERE fan_in_flag = 1 AND transfer_cashout_flag = 1) AS fan_in_flag__transfer_cashout_flag, count(*) FILTER (WHERE fan_in_flag = 1 AND dense_community_flag = 1) AS fan_in_flag__dense_community_flag, count(*) FILTER (WHERE fan_in_flag = 1 AND cycles_flag = 1) AS fan_in_flag__cycles_flag, count(*) FILTER (WHERE fan_in_flag = 1 AND association_flag = 1) AS fan_in_flag__association_flag, count(*) FILTER (WHERE fan_in_flag = 1 AND ringtoring_flag = 1) AS fan_in_flag__ringtoring_flag, count(*) FILTER (WHERE drain_flag = 1 AND drain_flag = 1) AS drain_flag__drain_flag, count(*) FILTER (WHERE drain_flag = 1 AND transfer_cashout_flag = 1) AS drain_flag__transfer_cashout_flag, count(*) FILTER (WHERE drain_flag = 1 AND dense_community_flag = 1) AS drain_flag__dense_community_flag, count(*) FILTER (WHERE drain_flag = 1 AND cycles_flag = 1) AS drain_flag__cycles_flag, count(*) FILTER (WHERE drain_flag = 1 AND association_flag = 1) AS drain_flag__association_flag, count(*) FILTER (WHERE drain_flag = 1 AND ringtoring_flag = 1) AS drain_flag__ringtoring_flag, count(*) FILTER (WHERE transfer_cashout_flag = 1 AND transfer_cashout_flag = 1) AS transfer_cashout_flag__transfer_cashout_flag, count(*) FILTER (WHERE transfer_cashout_flag = 1 AND dense_community_flag = 1) AS transfer_cashout_flag__dense_community_flag, count(*) FILTER (WHERE transfer_cashout_flag = 1 AND cycles_flag = 1) AS transfer_cashout_flag__cycles_flag, count(*) FILTER (WHERE transfer_cashout_flag = 1 AND association_flag = 1) AS transfer_cashout_flag__association_flag, count(*) FILTER (WHERE transfer_cashout_flag = 1 AND ringtoring_flag = 1) AS transfer_cashout_flag__ringtoring_flag, count(*) FILTER (WHERE dense_community_flag = 1 AND dense_community_flag = 1) AS dense_community_flag__dense_community_flag, count(*) FILTER (WHERE dense_community_flag = 1 AND cycles_flag = 1) AS dense_community_flag__cycles_flag, count(*) FILTER (WHERE dense_community_flag = 1 AND association_flag = 1) AS dense_community_flag__association_flag, count(*) FILTER (WHERE dense_community_flag = 1 AND ringtoring_flag = 1) AS dense_community_flag__ringtoring_flag, count(*) FILTER (WHERE cycles_flag = 1 AND cycles_flag = 1) AS cycles_flag__cycles_flag, count(*) FILTER (WHERE cycles_flag = 1 AND association_flag = 1) AS cycles_flag__association_flag, count(*) FILTER (WHERE cycles_flag = 1 AND ringtoring_flag = 1) AS cycles_flag__ringtoring_flag, count(*) FILTER (WHERE association_flag = 1 AND association_flag = 1) AS association_flag__association_flag, count(*) FILTER (WHERE association_flag = 1 AND ringtoring_flag = 1) AS association_flag__ringtoring_flag, count(*) FILTER (WHERE ringtoring_flag = 1 AND ringtoring_flag = 1) AS ringtoring_flag__ringtoring_flag FROM da),
ovl AS (
  SELECT split_part(pair, '__', 1) AS flag_a, split_part(pair, '__', 2) AS flag_b, accounts
  FROM (UNPIVOT ov ON fan_out_flag__fan_out_flag, fan_out_flag__fan_in_flag, fan_out_flag__drain_flag, fan_out_flag__transfer_cashout_flag, fan_out_flag__dense_community_flag, fan_out_flag__cycles_flag, fan_out_flag__association_flag, fan_out_flag__ringtoring_flag, fan_in_flag__fan_in_flag, fan_in_flag__drain_flag, fan_in_flag__transfer_cashout_flag, fan_in_flag__dense_community_flag, fan_in_flag__cycles_flag, fan_in_flag__association_flag, fan_in_flag__ringtoring_flag, drain_flag__drain_flag, drain_flag__transfer_cashout_flag, drain_flag__dense_community_flag, drain_flag__cycles_flag, drain_flag__association_flag, drain_flag__ringtoring_flag, transfer_cashout_flag__transfer_cashout_flag, transfer_cashout_flag__dense_community_flag, transfer_cashout_flag__cycles_flag, transfer_cashout_flag__association_flag, transfer_cashout_flag__ringtoring_flag, dense_community_flag__dense_community_flag, dense_community_flag__cycles_flag, dense_community_flag__association_flag, dense_community_flag__ringtoring_flag, cycles_flag__cycles_flag, cycles_flag__association_flag, cycles_flag__ringtoring_flag, association_flag__association_flag, association_flag__ringtoring_flag, ringtoring_flag__ringtoring_flag INTO NAME pair VALUE accounts)
)
SELECT wa.signal AS signal_a, wb.signal AS signal_b, CAST(o.accounts AS BIGINT) AS accounts
FROM ovl o JOIN signal_weights wa ON wa.flag_column = o.flag_a JOIN signal_weights wb ON wb.flag_column = o.flag_b

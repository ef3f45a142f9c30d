-- begins with star.cte
,
sums AS (SELECT sum(fan_out_flag) AS fan_out_flag, sum(fan_in_flag) AS fan_in_flag, sum(drain_flag) AS drain_flag, sum(transfer_cashout_flag) AS transfer_cashout_flag, sum(dense_community_flag) AS dense_community_flag, sum(cycles_flag) AS cycles_flag, sum(association_flag) AS association_flag, sum(ringtoring_flag) AS ringtoring_flag FROM da)
SELECT w.signal, CAST(COALESCE(u.flagged, 0) AS BIGINT) AS flagged
FROM signal_weights w LEFT JOIN (UNPIVOT sums ON fan_out_flag, fan_in_flag, drain_flag, transfer_cashout_flag, dense_community_flag, cycles_flag, association_flag, ringtoring_flag INTO NAME flag_column VALUE flagged) u
  ON u.flag_column = w.flag_column

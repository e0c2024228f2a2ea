WITH running AS (
    SELECT clm_num, trans_ts, ifnull(loss_paid, 0) + ifnull(reserve_change, 0) - ifnull(recovery, 0) AS change,
           sum(change) OVER (PARTITION BY clm_num ORDER BY trans_ts) AS so_far, sum(change) OVER (PARTITION BY clm_num) AS incurred_now
    FROM t_loss_reserve WHERE ifnull(void_flg, 'N') = 'N' AND clm_num IS NOT NULL AND trans_ts IS NOT NULL
)
SELECT clm_num, threshold, min(trans_ts) AS alert_ts, arg_min(so_far, trans_ts) AS incurred_at_alert, incurred_now
FROM running JOIN (VALUES (25000), (100000)) limits(threshold) ON so_far >= threshold GROUP BY ALL

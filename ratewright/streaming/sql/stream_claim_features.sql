-- uses: scoped_records
SELECT pol_num, clm_num, acc_mo, loss_dt, cvg, count(*) AS feature_cnt, sum(net_incurred) AS inc_loss,
       sum(net_paid) AS paid_loss, (paid_loss <= 0)::INTEGER AS cwop_cnt, max(trans_ts) AS last_trans_ts
FROM scoped_records WHERE cvg != 'OPTIONFRILLS' GROUP BY 1, 2, 3, 4, 5

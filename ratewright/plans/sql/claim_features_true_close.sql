-- uses: scoped_records
SELECT pol_num, clm_num, acc_mo, loss_dt, cvg,
       count(*) AS feature_cnt, sum(net_paid) AS paid_loss, count(*) FILTER (rsv_stat = 'CLOSE') AS close_cnt,
       (paid_loss <= 0 AND close_cnt = feature_cnt)::INTEGER AS cwop_cnt, (paid_loss <= 0)::INTEGER AS legacy_cwop_cnt
FROM scoped_records WHERE cvg != 'OPTIONFRILLS'
GROUP BY 1, 2, 3, 4, 5

-- uses: scoped_records
SELECT pol_num, clm_num, acc_mo, loss_dt, if(cvg = 'OTHER' AND cvg_cd = 'RENTAL', cvg_cd, cvg) AS cvg,
       sum(net_incurred) AS inc_loss, sum(net_paid) AS paid_loss, (paid_loss <= 0)::INTEGER AS cwop_cnt
FROM scoped_records WHERE scoped_records.cvg != 'OPTIONFRILLS'
GROUP BY 1, 2, 3, 4, 5

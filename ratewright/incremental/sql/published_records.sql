-- uses: scoped_records
-- Claim features as the restated exhibit sees them: closed quarters lack what was booked since 2025.
SELECT pol_num, clm_num, acc_mo, loss_dt, cvg,
       sum(net_incurred) AS inc_loss, sum(net_paid) AS paid_loss, (paid_loss <= 0)::INTEGER AS cwop_cnt
FROM scoped_records
WHERE (acc_mo::VARCHAR)[:4]::INTEGER * 100 + acc_mo % 100 >= 202407 OR (trans_ts >= DATE '2025-01-01') IS NOT TRUE
GROUP BY 1, 2, 3, 4, 5

-- uses: claim_features
SELECT pol_num, clm_num, acc_mo, loss_dt, cvg, (acc_mo::VARCHAR)[:4]::INTEGER AS accident_year, inc_loss
FROM claim_features WHERE inc_loss > 0

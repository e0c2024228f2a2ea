-- uses: claim_features, cover_periods
SELECT f.pol_num, clm_num, acc_mo, loss_dt, cvg, inc_loss,
       first(p.pol_pk ORDER BY pol_state_eff_dt DESC, p.pol_pk DESC NULLS LAST) AS pol_pk,
       count(row_xptn_dt) AS periods, count(DISTINCT p.pol_pk) AS terms,
       inc_loss * greatest(periods - 1, 0) AS overcounted_loss
FROM claim_features f
LEFT JOIN cover_periods p ON p.pol_num = f.pol_num AND loss_dt BETWEEN pol_state_eff_dt AND row_xptn_dt - 1
GROUP BY 1, 2, 3, 4, 5, 6

-- uses: feature_matches, claim_features_true_close
SELECT DISTINCT ON (pol_num, m.clm_num, acc_mo, loss_dt, cvg) pol_pk, cvg, yyyyqt, inc_loss, m.paid_loss, t.cwop_cnt
FROM feature_matches m JOIN claim_features_true_close t USING (pol_num, acc_mo, loss_dt, cvg)
WHERE m.clm_num IS NOT DISTINCT FROM t.clm_num
ORDER BY pol_state_eff_dt DESC, pol_pk DESC NULLS LAST

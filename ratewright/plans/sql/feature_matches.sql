-- uses: claim_features, cover_periods
SELECT claim_features.*, pol_pk, pol_state_eff_dt,
       (100 * (acc_mo::VARCHAR)[:4]::INTEGER + trunc((acc_mo % 100 - 1) / 3) + 1)::INTEGER AS yyyyqt
FROM claim_features JOIN cover_periods USING (pol_num)
WHERE loss_dt BETWEEN pol_state_eff_dt AND row_xptn_dt - 1

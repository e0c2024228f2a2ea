-- uses: claim_features, claim_attach
WITH looked_up AS (
    SELECT pol_num, clm_num, acc_mo, loss_dt, cvg, inc_loss,
           CASE
               WHEN pol_num IS NULL OR loss_dt IS NULL THEN 'missing_key'
               WHEN count(veh_unit_pk) = 0 THEN 'unknown_policy'
               WHEN bool_or(loss_dt BETWEEN pol_state_eff_dt AND row_xptn_dt - 1) THEN 'excluded_term'
               ELSE 'outside_cover'
           END AS reason,
           max(struct_pack(row_xptn_dt, veh_unit_pk, pol_pk)) FILTER (row_xptn_dt <= loss_dt) AS latest
    FROM claim_features ANTI JOIN claim_attach USING (pol_num, loss_dt) LEFT JOIN pol_vehicle USING (pol_num)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT * EXCLUDE (latest),
       if(reason = 'outside_cover', latest.pol_pk, NULL) AS last_pol_pk,
       if(reason = 'outside_cover', loss_dt - latest.row_xptn_dt, NULL) AS days_since_cover
FROM looked_up

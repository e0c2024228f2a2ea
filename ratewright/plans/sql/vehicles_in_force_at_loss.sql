-- uses: claim_features, vehicle_base
SELECT f.pol_num, clm_num, acc_mo, loss_dt, cvg, count(veh_unit_pk) AS vehicles,
       count(*) FILTER (full_cvg_flg = 'Y') AS full_cvg_vehicles, min(veh_unit_pk) AS first_veh_unit_pk
FROM claim_features f
LEFT JOIN vehicle_base v ON v.pol_num = f.pol_num AND loss_dt BETWEEN pol_state_eff_dt AND row_xptn_dt - 1
GROUP BY ALL

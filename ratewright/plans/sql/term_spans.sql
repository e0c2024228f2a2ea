-- uses: vehicle_base
SELECT pol_num, pol_pk, min(pol_state_eff_dt) AS start_dt, max(row_xptn_dt) AS expiry_dt
FROM vehicle_base WHERE pol_num IS NOT NULL AND pol_pk IS NOT NULL GROUP BY ALL

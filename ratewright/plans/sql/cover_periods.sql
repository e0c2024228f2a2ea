-- uses: earning_vehicles
SELECT DISTINCT pol_num, pol_pk, COLUMNS('_eff_dt$'), row_xptn_dt FROM earning_vehicles

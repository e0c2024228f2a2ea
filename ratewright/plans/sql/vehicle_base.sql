-- Active or expired vehicle rows whose cover period is valid and reaches 2019.
SELECT * FROM pol_vehicle
WHERE pol_stat IN ('ACTIVE', 'EXPIRED') AND pol_state_eff_dt < row_xptn_dt AND row_xptn_dt >= DATE '2019-01-01'

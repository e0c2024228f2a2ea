-- uses: vehicle_base
WITH starts AS (
    SELECT DISTINCT ON (pol_num, cur_term_eff_dt) pol_num, cur_term_eff_dt AS valid_from, undwrtg_tier, pay_pln, terrty_cd
    FROM vehicle_base WHERE pol_num IS NOT NULL AND cur_term_eff_dt IS NOT NULL ORDER BY veh_unit_pk
), changes AS (
    SELECT * FROM starts
    QUALIFY [undwrtg_tier, pay_pln, terrty_cd]
        IS DISTINCT FROM lag([undwrtg_tier, pay_pln, terrty_cd]) OVER (PARTITION BY pol_num ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY pol_num ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_current FROM changes

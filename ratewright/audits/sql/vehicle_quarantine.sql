SELECT veh_unit_pk, reason, pol_pk, pol_num
FROM (
    SELECT veh_unit_pk, pol_pk, pol_num,
           pol_pk IS NULL OR pol_num IS NULL AS missing_key,
           list_count([cur_term_eff_dt, pol_state_eff_dt, row_xptn_dt]) < 3 AS missing_date,
           row_xptn_dt - pol_state_eff_dt <= 0 AS empty_period,
           row_xptn_dt - pol_state_eff_dt > 999 AS long_period,
           cur_term_eff_dt > pol_state_eff_dt AS starts_before_term,
           ifnull(pol_term, 0) < 1 AS bad_term,
           ifnull(pol_stat, '') NOT IN ('ACTIVE', 'EXPIRED', 'CANCELLED', 'QUOTE') AS unknown_status
    FROM pol_vehicle
) UNPIVOT (broken FOR reason IN (missing_key, missing_date, empty_period, long_period, starts_before_term, bad_term, unknown_status))
WHERE broken

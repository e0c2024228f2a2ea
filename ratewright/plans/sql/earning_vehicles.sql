-- uses: study_parameters, vehicle_base
SELECT *,
       least(row_xptn_dt, (SELECT valued_on FROM study_parameters)) AS end_dt,
       (cur_term_eff_dt + INTERVAL 12 MONTH)::DATE - cur_term_eff_dt AS year_days
FROM vehicle_base
WHERE pol_state_eff_dt < (SELECT valued_on FROM study_parameters)

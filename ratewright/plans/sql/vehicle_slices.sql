-- uses: study_parameters, earning_vehicles, quarter_calendar
SELECT veh_unit_pk, pol_pk, pol_num, quarter_calendar.*,
       greatest(fstday, pol_state_eff_dt) AS stt_dt, least(lstday, end_dt) AS slice_end_dt,
       ((slice_end_dt - stt_dt) / year_days)::DECIMAL(7, 4) AS ee
FROM earning_vehicles
JOIN quarter_calendar ON fstday BETWEEN date_trunc('quarter', pol_state_eff_dt) AND end_dt - 1
WHERE yyyyqt >= (SELECT first_quarter FROM study_parameters)

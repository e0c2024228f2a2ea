-- uses: vehicle_slices
SELECT yyyyqt, terrty_cd, count(*) AS vehicles, sum(slice_end_dt - stt_dt) AS vehicle_days, ifnull(sum(ee), 0) AS ee
FROM vehicle_slices JOIN pol_vehicle USING (veh_unit_pk) GROUP BY ALL

-- uses: quarter_slices, policy_attributes, limit_recodes, policy_premium, accqtr_combined
WITH classes AS (
    SELECT DISTINCT veh_unit_pk, singlemulticar, bi_lmt, terrty_cd, anul_prmm_total
    FROM policy_attributes
    JOIN limit_recodes USING (veh_unit_pk) JOIN pol_vehicle USING (veh_unit_pk) JOIN policy_premium USING (veh_unit_pk)
), cells AS (
    SELECT pol_pk, yyyyqt, singlemulticar, bi_lmt, terrty_cd,
           sum(slice_end_dt - stt_dt)::BIGINT AS vehicle_days, sum(ee) AS ee, sum(ee * anul_prmm_total) AS ep
    FROM quarter_slices JOIN classes USING (veh_unit_pk) GROUP BY ALL
)
SELECT cells.*, ifnull(whole, 0)::DOUBLE * vehicle_days / sum(vehicle_days) OVER (PARTITION BY pol_pk, yyyyqt) AS loss
FROM cells LEFT JOIN (SELECT pol_pk, yyyyqt, sum(loss) AS whole FROM accqtr_combined GROUP BY ALL) USING (pol_pk, yyyyqt)

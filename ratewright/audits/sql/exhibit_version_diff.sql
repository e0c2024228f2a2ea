-- uses: accqtr_combined, earning_vehicles, vehicle_rates, quarter_slices, scoped_records
WITH old_vehicles AS (
    SELECT * FROM earning_vehicles WHERE greatest(pol_state_eff_dt, src_updt_dt) < DATE '2025-05-01'
), old_exposure AS (
    SELECT v.pol_pk, yyyyqt, cvg,
           sum(if(annual > 0, ((least(slice_end_dt, DATE '2025-05-01') - stt_dt) / year_days)::DECIMAL(7, 4), 0)) AS ee
    FROM old_vehicles v JOIN quarter_slices USING (veh_unit_pk) JOIN vehicle_rates USING (veh_unit_pk)
    GROUP BY ALL
), old_features AS (
    SELECT pol_num, clm_num, acc_mo, loss_dt, cvg, sum(net_incurred) AS loss
    FROM scoped_records WHERE (trans_ts >= DATE '2025-05-01') IS NOT TRUE GROUP BY ALL
), old_claims AS (
    SELECT pol_pk, (100 * (acc_mo::VARCHAR)[:4]::INTEGER + trunc((acc_mo % 100 - 1) / 3) + 1)::INTEGER AS yyyyqt, cvg,
           count(*) AS rpt_cnt, sum(loss) AS loss
    FROM old_features JOIN (SELECT DISTINCT pol_num, pol_pk, COLUMNS('_eff_dt$'), row_xptn_dt FROM old_vehicles) USING (pol_num)
    WHERE loss_dt BETWEEN pol_state_eff_dt AND row_xptn_dt - 1
    GROUP BY ALL
), versions AS (
    SELECT false AS is_new, pol_pk, yyyyqt, cvg, ee, ifnull(rpt_cnt, 0) AS rpt_cnt, ifnull(loss, 0) AS loss
    FROM old_exposure LEFT JOIN old_claims USING (pol_pk, yyyyqt, cvg)
    UNION ALL SELECT true, pol_pk, yyyyqt, cvg, ee, rpt_cnt, loss FROM accqtr_combined
)
SELECT pol_pk, yyyyqt, cvg,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END AS change_type,
       max(COLUMNS('^(ee|rpt_cnt|loss)$')) FILTER (NOT is_new) AS '\1_old',
       max(COLUMNS('^(ee|rpt_cnt|loss)$')) FILTER (is_new) AS '\1_new'
FROM versions GROUP BY 1, 2, 3
HAVING count(DISTINCT (ee, rpt_cnt, loss)) = count(*)

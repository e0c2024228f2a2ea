-- uses: scoped_records, vehicle_base
SELECT pol_num, clm_num, loss_dt, trans_ts, cvg, net_incurred AS incurred, terms IS NOT NULL AS covered, terms[1] AS pol_pk
FROM (
    SELECT *, (
        SELECT list(pol_pk ORDER BY pol_state_eff_dt DESC, pol_pk DESC NULLS LAST) FROM vehicle_base v
        WHERE v.pol_num = r.pol_num AND loss_dt BETWEEN pol_state_eff_dt AND row_xptn_dt - 1
    ) AS terms
    FROM scoped_records r
)

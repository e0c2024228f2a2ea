-- uses: vehicle_base
WITH cells AS (
    SELECT pol_pk, attribute, cell, max(cell) OVER (PARTITION BY pol_pk, attribute) AS kept_value
    FROM vehicle_base UNPIVOT INCLUDE NULLS (cell FOR attribute IN (
        fincl_resp_grp, undwrtg_tier, comp_dscnt_typ, full_cvg_flg, mrrd_flg, paid_in_full_dscnt_flg,
        advd_qte_dscnt_flg, edoc_dscnt_apld_flg, afnty_rt_grp, contns_ins_stat, pay_pln, grgng_zip_cd
    ))
    WHERE pol_pk IS NOT NULL
)
SELECT pol_pk, attribute, count(DISTINCT cell) AS distinct_values, kept_value,
       count(*) AS vehicles, count(*) FILTER (cell != kept_value) AS overridden
FROM cells GROUP BY ALL HAVING distinct_values >= 2

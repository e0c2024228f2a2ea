-- uses: policy_attributes, policy_windows, policy_premium, limit_recodes
SELECT policy_premium.* EXCLUDE (bi),
       struct_pack(
           agency, ho_companion, homeowner, bi_lmt, singlemulticar, pri_tenure, pri_bi, max_exp, fincl_resp_grp,
           undwrtg_tier, comp_dscnt_typ, full_cvg_flg, mrrd_flg, paid_in_full_dscnt_flg, advd_qte_dscnt_flg,
           edoc_dscnt_apld_flg, afnty_rt_grp, contns_ins_stat, pay_pln, ppa_cnt, expcat := NULL::VARCHAR, bi,
           uim_stack, terr, grgng_zip_cd
       ) AS attributes
FROM policy_attributes
JOIN (SELECT DISTINCT * FROM policy_windows) USING (veh_unit_pk)
JOIN policy_premium USING (veh_unit_pk)
JOIN limit_recodes USING (veh_unit_pk)
JOIN pol_vehicle USING (veh_unit_pk)

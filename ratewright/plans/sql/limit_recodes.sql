-- uses: limit_bands, bi_limit
SELECT veh_unit_pk,
       (SELECT band FROM limit_bands WHERE list_contains(limits, lps_day_ct)) AS pri_tenure,
       ifnull((SELECT label FROM limit_bands WHERE list_contains(limits, bi)), 'D Low') AS bi_lmt,
       ifnull((SELECT label FROM limit_bands WHERE prior_class = pri_bi_lmt_cat), pri_bi_lmt_cat) AS pri_bi,
       ifnull((SELECT label FROM limit_bands WHERE experience = max_drv_exp_grp), max_drv_exp_grp) AS max_exp
FROM pol_vehicle LEFT JOIN bi_limit USING (veh_unit_pk)

-- uses: policy_premium
SELECT veh_unit_pk,
       unnest(['BI', 'PIP', 'PD', 'COLL', 'COMP', 'UM', 'OTHER']) AS cvg,
       unnest([anul_prmm_bi, anul_prmm_pip, anul_prmm_pd, anul_prmm_coll, anul_prmm_comp, anul_prmm_um, anul_prmm_other]) AS annual,
       unnest([olep_bi, olep_pip, olep_pd, olep_coll, olep_comp, olep_um, olep_other]) AS onlevel
FROM policy_premium

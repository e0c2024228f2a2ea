-- uses: policy_premium
WITH rental AS (
    SELECT veh_unit_pk, sum(full_term_prmm_total) AS charged
    FROM pol_cvg WHERE cntrbt_to_prmm_flg = 'Y' AND cvg_cd = 'RENTAL' GROUP BY ALL
), parts AS (
    SELECT veh_unit_pk, anul_prmm_total AS whole,
           [anul_prmm_bi, anul_prmm_pd, anul_prmm_pip, anul_prmm_comp, anul_prmm_coll, anul_prmm_um,
            if(pol_term > 0, 12 / pol_term, 0) * ifnull(charged, 0)::DOUBLE] AS named
    FROM policy_premium LEFT JOIN rental USING (veh_unit_pk)
)
SELECT veh_unit_pk,
       unnest(['BI', 'PD', 'PIP', 'COMP', 'COLL', 'UM', 'RENTAL', 'OTHER']) AS cvg,
       unnest(named || [round(list_reduce([whole] || named, lambda rest, part: rest - part))]) AS annual,
       0 AS onlevel
FROM parts

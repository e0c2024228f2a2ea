-- uses: policy_attributes
SELECT veh_unit_pk, pol_pk, pol_num,
       count(*) OVER term AS ppa_cnt,
       arg_min_null(terrty_cd, veh_unit_pk) OVER term AS terr,
       (pol_pk IS NOT NULL AND rank() OVER policy = 1)::INTEGER AS is_expcat_anchor
FROM policy_attributes JOIN (SELECT veh_unit_pk, terrty_cd FROM pol_vehicle) USING (veh_unit_pk)
WINDOW term AS (PARTITION BY pol_pk), policy AS (PARTITION BY pol_num ORDER BY pol_pk NULLS LAST)

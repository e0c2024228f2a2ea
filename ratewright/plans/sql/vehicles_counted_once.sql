-- uses: earning_vehicles
SELECT veh_unit_pk, count(*) OVER term AS ppa_cnt, arg_min_null(terrty_cd, veh_unit_pk) OVER term AS terr
FROM earning_vehicles WINDOW term AS (PARTITION BY pol_pk)

-- uses: coverage_codes, policy_premium, quarter_slices, vehicle_rates
WITH owners AS (
    SELECT veh_unit_pk, co_cd, year(cur_term_eff_dt) AS term_year, pol_term FROM pol_vehicle
), charges AS (
    SELECT co_cd, term_year, coalesce(full_term_prmm_total, 0) AS amount, CASE
        WHEN cntrbt_to_prmm_flg IS DISTINCT FROM 'Y' THEN 'not_bearing'
        WHEN cvg_cd IS NULL OR bucket = 'fee' THEN 'excluded'
        WHEN owners.veh_unit_pk IS NULL THEN 'no_vehicle'
        WHEN owners.veh_unit_pk NOT IN (SELECT veh_unit_pk FROM policy_premium) THEN 'out_of_scope'
        WHEN pol_term IS NULL OR pol_term <= 0 OR term_year IS NULL THEN 'bad_term'
        ELSE 'earnable'
    END AS fate
    FROM pol_cvg LEFT JOIN coverage_codes USING (cvg_cd) LEFT JOIN owners USING (veh_unit_pk)
), written AS (
    SELECT co_cd, term_year, sum(amount) AS charged,
           sum(if(fate = 'not_bearing', amount, 0)) AS not_bearing, sum(if(fate = 'excluded', amount, 0)) AS excluded,
           sum(if(fate = 'no_vehicle', amount, 0)) AS no_vehicle, sum(if(fate = 'out_of_scope', amount, 0)) AS out_of_scope,
           sum(if(fate = 'bad_term', amount, 0)) AS bad_term, sum(if(fate = 'earnable', amount, 0)) AS earnable
    FROM charges GROUP BY ALL
), earnings AS (
    SELECT co_cd AS company, term_year AS year, fsum(once) AS once, fsum(every) AS every, fsum(by_coverage) AS by_coverage
    FROM (
        SELECT veh_unit_pk, anul_prmm_total * s.ee AS once FROM vehicle_slices s JOIN policy_premium USING (veh_unit_pk)
        UNION ALL BY NAME
        SELECT veh_unit_pk, anul_prmm_total * s.ee AS every FROM quarter_slices s JOIN policy_premium USING (veh_unit_pk)
        UNION ALL BY NAME
        SELECT veh_unit_pk, annual * ee AS by_coverage FROM quarter_slices JOIN vehicle_rates USING (veh_unit_pk)
    ) JOIN owners USING (veh_unit_pk)
    GROUP BY ALL
)
SELECT written.*, coalesce(once, 0) AS earned, earnable - earned AS not_earned, coalesce(every - once, 0) AS repeated,
       coalesce(by_coverage - every, 0) AS rounding, coalesce(by_coverage, 0) AS in_exhibit
FROM written LEFT JOIN earnings ON co_cd IS NOT DISTINCT FROM company AND term_year IS NOT DISTINCT FROM year

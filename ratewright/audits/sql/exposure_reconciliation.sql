-- uses: policy_attributes, earning_vehicles, policy_premium, quarter_slices
SELECT pol_pk, ifnull(sum(counted), 0) AS ee_term, ee_term - ifnull(sum(once), 0) AS ee_repeated,
       ifnull(sum(sliced), 0) AS ee_quarters, ifnull(sum(early), 0) AS ee_before_start,
       ee_term - ee_before_start - ee_quarters AS ee_rounding
FROM (
    SELECT v.pol_pk, ee AS counted,
           (greatest(least(v.end_dt, DATE '2019-01-01') - v.pol_state_eff_dt, 0) / year_days)::DECIMAL(18, 5) AS early
    FROM earning_vehicles v JOIN policy_attributes USING (veh_unit_pk) JOIN policy_premium USING (veh_unit_pk)
    UNION ALL BY NAME SELECT pol_pk, ee AS once FROM policy_premium
    UNION ALL BY NAME SELECT pol_pk, ee AS sliced FROM quarter_slices
)
GROUP BY pol_pk

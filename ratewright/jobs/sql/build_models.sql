-- uses: exhibit1, exhibit2
SELECT 'quarter_calendar' AS model, count(*) AS row_count, NULL::BIGINT AS vehicles, NULL::BIGINT AS terms FROM quarter_calendar
UNION ALL SELECT 'full_term_premium', count(*), count(DISTINCT veh_unit_pk), NULL FROM full_term_premium
UNION ALL SELECT 'bi_limit', count(*), count(DISTINCT veh_unit_pk), NULL FROM bi_limit
UNION ALL SELECT 'onlevel_premium', count(*), count(DISTINCT veh_unit_pk), NULL FROM onlevel_premium
UNION ALL SELECT 'policy_premium', count(*), count(DISTINCT veh_unit_pk), count(DISTINCT pol_pk) FROM policy_premium
UNION ALL SELECT 'policy_attributes', count(*), count(DISTINCT veh_unit_pk), count(DISTINCT pol_pk) FROM policy_attributes
UNION ALL SELECT 'quarter_slices', count(*), count(DISTINCT veh_unit_pk), count(DISTINCT pol_pk) FROM quarter_slices
UNION ALL SELECT 'claim_features', count(*), NULL, NULL FROM claim_features
UNION ALL SELECT 'claim_attach', count(*), NULL, count(DISTINCT pol_pk) FROM claim_attach
UNION ALL SELECT 'accqtr_premium', count(*), NULL, count(DISTINCT pol_pk) FROM accqtr_premium
UNION ALL SELECT 'accqtr_claims', count(*), NULL, count(DISTINCT pol_pk) FROM accqtr_claims
UNION ALL SELECT 'accqtr_combined', count(*), NULL, count(DISTINCT pol_pk) FROM accqtr_combined
UNION ALL SELECT 'exhibit1', count(*), NULL, count(DISTINCT pol_pk) FROM exhibit1
UNION ALL SELECT 'exhibit2', count(*), NULL, count(DISTINCT pol_pk) FROM exhibit2

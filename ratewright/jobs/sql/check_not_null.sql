-- uses: exhibit1, exhibit2
SELECT 'exhibit1' AS table_name, 'not_null_pol_pk' AS check_name, pol_num, pol_pk, pol_state_eff_dt, NULL AS yyyyqt, ee_pd
FROM exhibit1 WHERE pol_pk IS NULL
UNION ALL
SELECT 'exhibit2', 'not_null_pol_pk', pol_num, pol_pk, pol_state_eff_dt, yyyyqt, ee_pd::DECIMAL(18, 4)
FROM exhibit2 WHERE pol_pk IS NULL
UNION ALL
SELECT 'exhibit2', 'not_null_yyyyqt', pol_num, pol_pk, pol_state_eff_dt, yyyyqt, ee_pd::DECIMAL(18, 4)
FROM exhibit2 WHERE yyyyqt IS NULL

-- uses: exhibit1, exhibit2
SELECT 'exhibit1' AS table_name, 'unique_pol_pk' AS check_name, pol_pk, NULL AS yyyyqt, count(*) AS row_count
FROM exhibit1 GROUP BY pol_pk HAVING row_count > 1
UNION ALL
SELECT 'exhibit2', 'unique_pol_pk_yyyyqt', pol_pk, yyyyqt, count(*) FROM exhibit2 GROUP BY ALL HAVING count(*) > 1

-- uses: land_tables, land_prefilter, exhibit_checks, accqtr_combined
SELECT table_name, 'land' AS stage, row_count, max(amount_sum) AS control_total, NULL::BIGINT AS failures
FROM land_tables GROUP BY table_name, row_count
UNION ALL SELECT 't_loss_reserve', 'land', count(*), sum(loss_paid), NULL FROM land_prefilter
UNION ALL
SELECT table_name, 'build', rows_checked, if(table_name = 'exhibit2', (SELECT sum(loss) FROM accqtr_combined), NULL), sum(failures)
FROM exhibit_checks WHERE severity = 'error' GROUP BY table_name, rows_checked

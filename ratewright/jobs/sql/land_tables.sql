-- uses: source_profile, onlevel_long
WITH amounts AS (
    SELECT 'premium_' || lower(cvg) AS table_name, if(cvg = 'TOTAL_VEH', 'total', 'totprem') AS column_name, sum(ol_prmm) AS amount_sum
    FROM onlevel_long GROUP BY ALL
    UNION ALL SELECT 'pol_cvg', 'full_term_prmm_total', sum(full_term_prmm_total) FROM pol_cvg
)
SELECT table_name, column_name, row_count, null_count, if(null_count < row_count, amount_sum, NULL) AS amount_sum
FROM source_profile LEFT JOIN amounts USING (table_name, column_name) WHERE table_name != 't_loss_reserve'

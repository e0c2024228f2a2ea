-- uses: accqtr_combined, term_attributes
SELECT *, yyyyqt // 100 AS accident_year FROM accqtr_combined LEFT JOIN term_attributes USING (pol_pk)

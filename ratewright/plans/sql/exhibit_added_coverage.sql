-- uses: vehicle_rates=rates_with_rental, claim_features=features_with_rental, accqtr_combined
SELECT yyyyqt, cvg, sum(COLUMNS('^(ee|ep|rpt_cnt|loss)$')) AS '\1' FROM accqtr_combined GROUP BY ALL

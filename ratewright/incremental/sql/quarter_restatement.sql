-- uses: claim_features=published_records, claim_attach=published_matches, accqtr_combined
SELECT yyyyqt, if(yyyyqt < 202403, DATE '2025-01-01', DATE '2025-07-01') AS valuation_dt,
       count(*) FILTER (cvg = 'PD') AS row_count, ifnull(sum(ee) FILTER (cvg = 'PD'), 0) AS ee_pd,
       ifnull(sum(COLUMNS('^(ep|olep|loss|rpt_cnt)$')), 0) AS '\1'
FROM accqtr_combined GROUP BY yyyyqt

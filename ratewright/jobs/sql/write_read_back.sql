-- uses: exhibit2
SELECT pol_pk, yyyyqt, pol_num, agency, terr, COLUMNS('^(ee|ep|loss|rpt_cnt)_(pd|coll)$')
FROM exhibit2 ORDER BY yyyyqt DESC, pol_pk DESC NULLS LAST LIMIT 100

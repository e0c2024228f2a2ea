-- uses: exhibit1
SELECT pol_num, pol_pk, COLUMNS('_dt$'), agency, bi_lmt, ppa_cnt, terr, COLUMNS('_total$'),
       EXISTS (SELECT 1 FROM pol_vehicle v WHERE src_updt_dt >= DATE '2025-06-01' AND v.pol_pk IS NOT DISTINCT FROM e.pol_pk) AS rebuilt
FROM exhibit1 e

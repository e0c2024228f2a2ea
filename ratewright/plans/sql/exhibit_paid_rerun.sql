-- uses: study_parameters=paid_parameters, exhibit2
SELECT pol_pk, yyyyqt, COLUMNS('^(ee|ep|olep|loss|rpt_cnt|rptxcwop)_'), end_dt, ppa_cnt FROM exhibit2

-- uses: exhibit1, claim_features
WITH periods AS (
    SELECT pol_num, pol_pk, COLUMNS('_dt$'), COLUMNS('^ee_') FROM exhibit1
), claims AS (
    SELECT pol_num AS policy, loss_dt, cvg, rpt_cnt, 1 - cwop_cnt AS rptxcwop, inc_loss AS loss FROM claim_features
)
SELECT periods.*,
       ifnull(sum(COLUMNS('^(rpt.*|loss)$')) FILTER (cvg = 'PD'), 0) AS '\1_pd',
       ifnull(sum(COLUMNS('^(rpt.*|loss)$')) FILTER (cvg = 'COLL'), 0) AS '\1_coll',
       ifnull(sum(COLUMNS('^(rpt.*|loss)$')), 0) AS '\1_pol'
FROM periods LEFT JOIN claims ON policy = pol_num AND loss_dt BETWEEN pol_state_eff_dt AND row_xptn_dt - 1
GROUP BY ALL

-- uses: claim_features
SELECT pol_num, clm_num,
       max(COLUMNS('^(.*_loss)$')) FILTER (cvg = 'BI') AS '\1_bi',
       max(COLUMNS('^(.*_loss)$')) FILTER (cvg = 'PIP') AS '\1_pip',
       max(COLUMNS('^(.*_loss)$')) FILTER (cvg = 'PD') AS '\1_pd',
       max(COLUMNS('^(.*_loss)$')) FILTER (cvg = 'COLL') AS '\1_coll',
       max(COLUMNS('^(.*_loss)$')) FILTER (cvg = 'COMP') AS '\1_comp',
       max(COLUMNS('^(.*_loss)$')) FILTER (cvg = 'UM') AS '\1_um'
FROM claim_features GROUP BY pol_num, clm_num

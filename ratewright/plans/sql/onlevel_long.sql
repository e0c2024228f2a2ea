SELECT veh_unit_pk, cvg, ifnull(sum(totprem), 0) AS ol_prmm
FROM (
    SELECT 'BI' AS cvg, * FROM premium_bi
    UNION ALL SELECT 'PIP', * FROM premium_pip
    UNION ALL SELECT 'PD', * FROM premium_pd
    UNION ALL SELECT 'COLL', * FROM premium_coll
    UNION ALL SELECT 'COMP', * FROM premium_comp
    UNION ALL SELECT 'UMBI', * FROM premium_umbi
    UNION ALL SELECT 'UMPD', * FROM premium_umpd
    UNION ALL SELECT 'TOTAL_VEH', * FROM premium_total_veh
)
GROUP BY ALL

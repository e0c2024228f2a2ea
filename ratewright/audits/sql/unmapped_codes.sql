-- uses: limit_bands, companion_classes, coverage_codes
WITH seen AS (
    SELECT 'lps_day_ct' AS column_name, lps_day_ct AS code, code IN (SELECT unnest(limits) FROM limit_bands) AS listed FROM pol_vehicle
    UNION ALL SELECT 'pri_bi_lmt_cat', pri_bi_lmt_cat AS code, code IN (SELECT prior_class FROM limit_bands) FROM pol_vehicle
    UNION ALL SELECT 'max_drv_exp_grp', max_drv_exp_grp AS code, code IN (SELECT experience FROM limit_bands) FROM pol_vehicle
    UNION ALL SELECT 'ho_lvl_typ', ho_lvl_typ AS code, code IN (SELECT ho_lvl_typ FROM companion_classes) FROM pol_vehicle
    UNION ALL SELECT 'cvg_cd', cvg_cd AS code, code IN (SELECT cvg_cd FROM coverage_codes) FROM pol_cvg
    UNION ALL SELECT 'co_cd', co_cd AS code, code IN ('ALN_HPCIC', 'ALN_PIC', 'ALN_PSIA', 'PSIA', 'ALN_TEACH') FROM t_loss_reserve
)
SELECT column_name, code, count(*) AS row_count, row_count / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM seen GROUP BY column_name, code, listed
QUALIFY NOT listed

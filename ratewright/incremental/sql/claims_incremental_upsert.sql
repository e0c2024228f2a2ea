-- uses: scoped_records, claim_attach
WITH batches AS (
    SELECT struct_pack(pol_num, clm_num, acc_mo, loss_dt, cvg) AS feature,
           ifnull(max((trans_ts >= DATE '2025-06-01')::INTEGER + (trans_ts >= DATE '2025-07-01')::INTEGER), 0) AS batch
    FROM scoped_records GROUP BY ALL
)
SELECT pol_pk, cvg, yyyyqt, count(*) AS rpt_cnt, count(*) FILTER (cwop_cnt = 0) AS rptxcwop,
       sum(inc_loss) AS incurred, sum(paid_loss) AS paid, max(batch) AS last_batch
FROM claim_attach JOIN batches ON feature IS NOT DISTINCT FROM struct_pack(pol_num, clm_num, acc_mo, loss_dt, cvg)
GROUP BY 1, 2, 3

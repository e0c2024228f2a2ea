-- uses: term_spans, scoped_records
SELECT t.pol_num, pol_pk, start_dt, count(DISTINCT clm_num) AS prior_claims, ifnull(sum(net_paid), 0) AS prior_paid,
       min(start_dt - loss_dt) AS days_since_loss
FROM term_spans t
LEFT JOIN scoped_records r ON r.pol_num = t.pol_num AND loss_dt BETWEEN start_dt - 1095 AND start_dt - 1 AND trans_ts < start_dt
GROUP BY ALL

SELECT pol_num, clm_num, acc_mo, loss_dt, trans_ts, loss_paid,
       CASE
           WHEN pol_num IS NULL OR clm_num IS NULL THEN 'missing_key'
           WHEN NOT regexp_full_match(pol_num, '[A-Z0-9]+') THEN 'untidy_policy_number'
           WHEN acc_mo IS NULL OR loss_dt IS NULL OR trans_ts IS NULL THEN 'missing_date'
           WHEN NOT regexp_full_match(acc_mo::VARCHAR, '\d{4}(0[1-9]|1[0-2])') THEN 'bad_month'
           WHEN acc_mo::VARCHAR != strftime(loss_dt, '%Y%m') THEN 'month_mismatch'
           WHEN trans_ts < loss_dt THEN 'booked_before_loss'
       END AS reason
FROM t_loss_reserve WHERE reason IS NOT NULL

-- uses: scoped_records
SELECT * EXCLUDE (peril_desc, cvg_cd, prod_cd, co_cd, policy_state, prmy_acc_cause, void_flg, trans_ts, net_paid, net_incurred)
FROM scoped_records

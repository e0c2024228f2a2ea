-- uses: quarter_calendar
SELECT clm_num, yyyyqt, sum(reserve_change) AS open_reserve,
       ifnull(sum(loss_paid), 0) - ifnull(sum(recovery), 0) AS paid_to_date, max(trans_ts)::DATE AS last_booking_dt
FROM t_loss_reserve JOIN quarter_calendar ON trans_ts < lstday
WHERE ifnull(void_flg, 'N') = 'N' AND clm_num IS NOT NULL AND yyyyqt BETWEEN 201901 AND 202502
GROUP BY 1, 2 HAVING open_reserve != 0

SELECT window_start::DATE AS window_start, prod_cd, count(*) AS bookings, ifnull(sum(loss_paid), 0) AS paid,
       ifnull(sum(reserve_change), 0) AS reserved, ifnull(sum(recovery), 0) AS recovered
FROM (SELECT *, unnest(generate_series(trans_ts::DATE - 6, trans_ts::DATE, INTERVAL 1 DAY)) AS window_start FROM t_loss_reserve)
WHERE ifnull(void_flg, 'N') = 'N' GROUP BY ALL

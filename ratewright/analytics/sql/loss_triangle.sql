-- uses: scoped_records
WITH dated AS (
    SELECT *, try_strptime(acc_mo::VARCHAR, '%Y%m') AS happened FROM scoped_records
    WHERE cvg != 'OPTIONFRILLS' AND acc_mo <= 202506 AND acc_mo % 100 BETWEEN 1 AND 12 AND trans_ts < DATE '2025-07-01'
), lagged AS (
    SELECT *, 100 * year(happened) + quarter(happened) AS yyyyqt, date_diff('quarter', happened, trans_ts) AS booked_lag,
           unnest(generate_series(0, date_diff('quarter', happened, DATE '2025-06-30'))) AS dev_lag
    FROM dated
)
SELECT cvg, yyyyqt, dev_lag,
       ifnull(sum(COLUMNS('^net_(.*)')) FILTER (booked_lag <= dev_lag), 0) AS '\1',
       count(DISTINCT clm_num) FILTER (booked_lag <= dev_lag) AS claims
FROM lagged GROUP BY 1, 2, 3

-- uses: earning_vehicles, policy_premium
WITH months AS (
    SELECT co_cd, year_days, anul_prmm_total / year_days AS worth, v.pol_state_eff_dt AS opens, v.row_xptn_dt - opens AS length,
           unnest(generate_series(DATE '2019-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM earning_vehicles v JOIN policy_premium USING (veh_unit_pk) WHERE year_days IS NOT NULL
), elapsed AS (
    SELECT *, least(greatest(month_start - opens, 0), length) AS at_start,
           least(greatest(last_day(month_start) + 1 - opens, 0), length) AS at_end
    FROM months
)
SELECT co_cd, month_start, sum((at_end - at_start) / year_days) AS ee,
       sum(if(date_trunc('month', opens) = month_start, worth * length, 0)) AS written,
       sum(worth * (at_end - at_start)) AS earned, sum(if(at_end > 0, worth * (length - at_end), 0)) AS unearned
FROM elapsed GROUP BY ALL

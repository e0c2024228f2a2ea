WITH covered AS (
    SELECT pol_num, pol_state_eff_dt AS opens, row_xptn_dt AS closes FROM pol_vehicle
    WHERE pol_stat IN ('ACTIVE', 'EXPIRED') AND opens < closes
)
SELECT as_of_dt, count(*) FILTER (as_of_dt < closes) AS vehicles, count(DISTINCT pol_num) FILTER (as_of_dt < closes) AS policies,
       count(*) FILTER (as_of_dt = opens) AS started, count(*) FILTER (as_of_dt = closes) AS ended
FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS as_of_dt)
LEFT JOIN covered ON as_of_dt BETWEEN opens AND closes
GROUP BY ALL

-- uses: policy_premium
WITH vehicles AS (
    SELECT *, min(pol_state_eff_dt) OVER (PARTITION BY pol_num, pol_pk) AS start_dt
    FROM policy_premium WHERE pol_num IS NOT NULL AND pol_pk IS NOT NULL
), terms AS (
    SELECT pol_num, pol_pk, start_dt, max(row_xptn_dt) AS expiry_dt, sum(ft_prmm_total) FILTER (pol_state_eff_dt = start_dt) AS premium
    FROM vehicles GROUP BY ALL
)
SELECT *, lead(pol_pk) OVER policy AS next_pol_pk, lead(premium) OVER policy AS next_premium,
       lead(start_dt) OVER policy - expiry_dt AS gap_days, (gap_days <= 30) IS TRUE AS renewed
FROM terms WINDOW policy AS (PARTITION BY pol_num ORDER BY start_dt, pol_pk)
QUALIFY expiry_dt < DATE '2025-06-01'

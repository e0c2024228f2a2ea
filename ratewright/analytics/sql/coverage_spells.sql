-- uses: vehicle_base
WITH openings AS (
    SELECT DISTINCT pol_num, pol_state_eff_dt AS start_dt FROM vehicle_base v
    WHERE NOT EXISTS (
        SELECT 1 FROM vehicle_base o WHERE o.pol_num = v.pol_num AND v.pol_state_eff_dt BETWEEN o.pol_state_eff_dt + 1 AND o.row_xptn_dt
    )
), spells AS (
    SELECT v.pol_num, start_dt, max(row_xptn_dt) AS expiry_dt, count(*) AS vehicles, count(DISTINCT pol_pk) AS terms
    FROM vehicle_base v ASOF JOIN openings o ON o.pol_num = v.pol_num AND pol_state_eff_dt >= start_dt
    GROUP BY ALL
)
SELECT *, row_number() OVER policy AS spell_no, start_dt - lag(expiry_dt) OVER policy AS lapse_days
FROM spells WINDOW policy AS (PARTITION BY pol_num ORDER BY start_dt)

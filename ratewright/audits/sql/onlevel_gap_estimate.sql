-- uses: loss_ratio_by_quarter, quarter_slices, vehicle_rates, onlevel_premium
WITH split AS (
    SELECT yyyyqt, cvg,
           coalesce(fsum(ee * annual) FILTER (olep_total IS NOT NULL), 0) AS rerated_ep,
           coalesce(fsum(ee * annual) FILTER (olep_total IS NULL), 0) AS gap_ep,
           count(DISTINCT veh_unit_pk) FILTER (olep_total IS NULL AND annual > 0) AS gap_vehicles
    FROM quarter_slices JOIN vehicle_rates USING (veh_unit_pk) LEFT JOIN onlevel_premium USING (veh_unit_pk)
    GROUP BY ALL
)
SELECT *, if(olep > 0 AND rerated_ep > 0.005, gap_ep * olep / rerated_ep, NULL) AS gap_olep,
       if(olep > 0, loss / olep, NULL) AS reported_loss_ratio,
       if(olep + gap_olep > 0, loss / (olep + gap_olep), NULL) AS completed_loss_ratio
FROM (SELECT yyyyqt, cvg, coalesce(olep, 0) AS olep, coalesce(loss, 0) AS loss FROM loss_ratio_by_quarter)
JOIN split USING (yyyyqt, cvg)

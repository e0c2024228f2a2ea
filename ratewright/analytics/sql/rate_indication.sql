-- uses: accqtr_combined, chain_ladder_ultimates, quarter_calendar
SELECT *, if(olep > 0, trended_loss / olep, NULL) AS projected_loss_ratio, projected_loss_ratio / 0.7 AS indicated_factor
FROM (
    SELECT cvg, ifnull(sum(olep), 0) AS olep, sum(loss) AS loss, sum(loss * ifnull(to_ultimate, 1)) AS ultimate_loss,
           sum(loss * ifnull(to_ultimate, 1) * 1.05 ** (date_diff('quarter', fstday, DATE '2026-07-01') / 4)) AS trended_loss
    FROM accqtr_combined JOIN quarter_calendar USING (yyyyqt) LEFT JOIN chain_ladder_ultimates USING (cvg, yyyyqt)
    GROUP BY cvg
)

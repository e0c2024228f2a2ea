-- uses: loss_ratio_by_quarter, chain_ladder_ultimates
WITH quarters AS (
    SELECT cvg, yyyyqt, olep, ifnull(incurred, 0) AS loss, ifnull(to_ultimate, 1) AS to_ultimate
    FROM loss_ratio_by_quarter FULL JOIN chain_ladder_ultimates USING (cvg, yyyyqt)
), coverages AS (
    SELECT cvg, sum(loss) / nullif(sum(olep / to_ultimate), 0) AS expected_loss_ratio FROM quarters GROUP BY ALL
)
SELECT *, ifnull(expected_loss_ratio * (olep - olep / to_ultimate), 0) AS unreported_loss,
       loss + unreported_loss AS ultimate_loss
FROM quarters JOIN coverages USING (cvg)

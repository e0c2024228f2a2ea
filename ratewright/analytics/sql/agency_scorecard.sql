-- uses: described_experience
WITH totals AS (
    SELECT accident_year, agency, count(DISTINCT pol_num) AS policies, ifnull(sum(ep), 0) AS ep, sum(loss) AS loss
    FROM described_experience GROUP BY ALL
), rated AS MATERIALIZED (
    SELECT *, ep / nullif(sum(ep) OVER (PARTITION BY accident_year), 0) AS ep_share, if(ep > 0, loss / ep, NULL) AS loss_ratio
    FROM totals
)
SELECT *,
       if(ep > 0, 1 + (SELECT count(*) FROM rated r WHERE r.accident_year = own.accident_year AND r.loss_ratio > own.loss_ratio), NULL)
           AS loss_ratio_rank
FROM rated own

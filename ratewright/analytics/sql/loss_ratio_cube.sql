-- uses: described_experience
SELECT *, loss / nullif(ep, 0) AS loss_ratio
FROM (
    SELECT grouping(accident_year, cvg, undwrtg_tier, terr) AS rolled_up, accident_year, cvg, undwrtg_tier, terr,
           count(DISTINCT pol_pk) FILTER (ee > 0) AS terms, ifnull(sum(COLUMNS('^(ep|loss|rpt_cnt)$')), 0) AS '\1'
    FROM described_experience GROUP BY CUBE (accident_year, cvg, undwrtg_tier, terr) HAVING count(*) > 0
)

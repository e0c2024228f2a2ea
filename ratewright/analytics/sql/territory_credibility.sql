-- uses: described_experience
WITH levels AS (
    SELECT grouping(terr, grgng_zip_cd) AS level, cvg, terr, grgng_zip_cd, sum(COLUMNS('^(ee|rptxcwop|loss)$')) AS '\1',
           least(1, sqrt(sum(rptxcwop) / 1082)) AS credibility, sum(loss) / sum(ee) AS cost
    FROM described_experience WHERE ee > 0 GROUP BY cvg, ROLLUP (terr, grgng_zip_cd)
)
SELECT z.* EXCLUDE (level, cost),
       b.cost + t.credibility * (t.cost - b.cost) AS territory_pure_premium,
       territory_pure_premium + z.credibility * (z.cost - territory_pure_premium) AS blended_pure_premium
FROM levels z
JOIN levels t ON t.level = 1 AND t.cvg = z.cvg AND t.terr IS NOT DISTINCT FROM z.terr
JOIN levels b ON b.level = 3 AND b.cvg = z.cvg
WHERE z.level = 0

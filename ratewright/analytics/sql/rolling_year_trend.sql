-- uses: described_experience, quarter_calendar
WITH quarters AS (
    SELECT cvg, terr, yyyyqt, ifnull(sum(COLUMNS('^(ee|rptxcwop|loss)$')), 0) AS '\1'
    FROM (
        SELECT * FROM described_experience
        UNION ALL BY NAME
        SELECT cvg, terr, unnest((SELECT list(yyyyqt) FROM quarter_calendar WHERE yyyyqt BETWEEN 201901 AND 202502)) AS yyyyqt
        FROM (SELECT DISTINCT cvg, terr FROM described_experience)
    )
    GROUP BY ALL
), years AS (
    SELECT cvg, terr, yyyyqt,
           sum(COLUMNS('^(ee|rptxcwop|loss)$')) OVER (PARTITION BY cvg, terr ORDER BY yyyyqt ROWS 3 PRECEDING) AS '\1'
    FROM quarters QUALIFY yyyyqt >= 201904
), rated AS (
    SELECT *, rptxcwop / nullif(ee, 0) AS frequency, loss / nullif(ee, 0) AS pure_premium FROM years
)
SELECT *,
       if(count(*) FILTER (pure_premium > 0) OVER fit = 12,
          exp(4 * regr_slope(ln(if(pure_premium > 0, pure_premium, 1)), yyyyqt // 100 * 4 + yyyyqt % 100) OVER fit),
          NULL) AS annual_trend_factor
FROM rated WINDOW fit AS (PARTITION BY cvg, terr ORDER BY yyyyqt ROWS 11 PRECEDING)
